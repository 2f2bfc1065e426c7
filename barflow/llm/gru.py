"""A gated recurrent network with a class-factored softmax, trained by truncated backpropagation through time.

Inputs and targets are zero-based token ids. The `END` token terminates a document and resets the hidden state when
it is read. A token's probability is its class probability times its probability within the class, so each prediction
needs `n_classes + class_size` outputs instead of their product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from barflow.llm.arrays import row_sums
from barflow.llm.learning import Adam

END = 0
WINDOW = 32
_SCORING_SEQUENCE_LENGTH = 2048
# Scoring needs no gradients, so windows grow as sequences finish to keep about this many tokens per window.
_SCORING_TOKENS = 4096
# Prevents exp from overflowing in single precision without an extra pass to find the maximum logit.
_MAX_LOGIT = 60.0

_Runs = list[tuple[int, slice]]


class _Layers(NamedTuple):
    """Views of the flat weights. Gate order is update, reset, candidate; an output layer's last column is its bias."""

    inputs: np.ndarray
    recurrent: np.ndarray
    to_class: np.ndarray
    to_unit: np.ndarray


class _ForwardCache(NamedTuple):
    """A window's forward activations, cached by time step and sequence for the backward pass."""

    before: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class _Window(NamedTuple):
    """A window's target positions (`places`), flat non-padding indices (`live`), input tokens and forward cache."""

    places: np.ndarray
    live: np.ndarray
    inputs: np.ndarray
    trace: _ForwardCache


@dataclass(frozen=True)
class Gru:
    """A GRU language model whose output bias includes a fixed unigram prior.

    `prior[c, k]` is the corpus frequency of token `c * class_size + k`. An untrained network is therefore the unigram
    model, and training learns how context shifts that distribution.
    """

    prior: np.ndarray
    hidden: int
    weights: np.ndarray

    @staticmethod
    def untrained(prior: np.ndarray, hidden: int) -> "Gru":
        if hidden % 2:
            raise ValueError("the number of hidden cells must be even")
        n_weights = 3 * hidden * (prior.size + hidden) + (len(prior) + prior.size) * (
            hidden + 1
        )
        network = Gru(prior, hidden, np.zeros(n_weights, np.float32))
        rng = np.random.default_rng(0)
        layers = network._layers(network.weights)
        layers.inputs[:] = rng.normal(0, 0.1, layers.inputs.shape)
        layers.recurrent[:] = rng.normal(
            0, 0.3 / np.sqrt(hidden), layers.recurrent.shape
        )
        # Vary the update gate bias so that initial memory timescales range from one token to dozens.
        layers.inputs[:, 0] += np.linspace(-0.5, 1.5, hidden)
        return network

    def log_probabilities(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's natural log probability, carrying the hidden state from its first token to `END`."""
        first_doc_indices = np.flatnonzero(
            np.diff(offsets[:-1] // _SCORING_SEQUENCE_LENGTH, prepend=-1)
        )
        boundaries = np.append(offsets[first_doc_indices], len(tokens))
        log_probs = np.empty(len(tokens))
        for positions, valid_indices, _, cache in self._windows(
            tokens, boundaries, _SCORING_TOKENS
        ):
            log_probs[positions] = self._outputs(
                cache.after, valid_indices, tokens[positions]
            )
        return row_sums(log_probs, offsets)

    def train(
        self, tokens: np.ndarray, optimiser: Adam, rate: float, lane_length: int
    ) -> None:
        """Train one pass over `tokens`, batched as sequences of up to `lane_length`, with one update per window."""
        max_weight = _MAX_LOGIT / (self.hidden + 1)
        for gradient in self.gradients(tokens, lane_length):
            optimiser.step(gradient, rate / (1 + optimiser.steps / 200) ** 0.5)
            for output_weights in self._layers(self.weights)[2:]:
                np.clip(output_weights, -max_weight, max_weight, out=output_weights)

    def gradients(self, tokens: np.ndarray, lane_length: int) -> Iterator[np.ndarray]:
        """Yield the gradient of each window's mean loss. Hidden state carries across windows, but gradients do not."""
        boundaries = np.linspace(0, len(tokens), len(tokens) // lane_length + 2).astype(
            np.int64
        )
        for positions, valid_indices, inputs, cache in self._windows(
            tokens, boundaries
        ):
            gradient = np.zeros_like(self.weights)
            d_states = np.zeros_like(cache.after)
            layer_gradients = self._layers(gradient)
            self._outputs(
                cache.after, valid_indices, tokens[positions], layer_gradients, d_states
            )
            self._backward(inputs, cache, d_states, layer_gradients)
            yield gradient / len(positions)

    def _layers(self, flat: np.ndarray) -> _Layers:
        dim, (n_classes, class_size) = self.hidden, self.prior.shape
        shapes = (
            (self.prior.size, 3, dim),
            (3, dim, dim),
            (n_classes, dim + 1),
            (n_classes, class_size, dim + 1),
        )
        bounds = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return _Layers(
            *(
                flat[start:stop].reshape(shape)
                for (start, stop), shape in zip(bounds, shapes, strict=True)
            )
        )

    def _windows(
        self, tokens: np.ndarray, boundaries: np.ndarray, min_tokens: int = 0
    ) -> Iterator[_Window]:
        """Run the forward pass one window at a time. Sequences are sorted longest first and dropped once finished."""
        order = np.argsort(-np.diff(boundaries), kind="stable")
        starts = boundaries[:-1][order]
        lengths = np.diff(boundaries)[order]
        offset = 0
        shifted = np.insert(tokens[:-1], 0, END)
        state = np.zeros((len(starts), self.hidden), self.weights.dtype)
        while batch_size := np.count_nonzero(lengths > offset):
            steps = np.arange(
                offset, min(offset + max(WINDOW, min_tokens // batch_size), lengths[0])
            )[:, None]
            positions = starts[:batch_size] + steps
            valid_indices = np.flatnonzero(steps < lengths[:batch_size])
            inputs = shifted.take(positions, mode="clip")
            cache = self._forward(inputs, state[:batch_size])
            state = cache.after[-1]
            offset = offset + len(steps)
            yield _Window(positions.take(valid_indices), valid_indices, inputs, cache)

    def _forward(self, inputs: np.ndarray, state: np.ndarray) -> _ForwardCache:
        layers = self._layers(self.weights)
        gates = layers.inputs.reshape(-1, self.hidden).take(_gate_rows(inputs), axis=0)
        cache = _ForwardCache(
            np.empty_like(gates[:, 0]),
            np.empty_like(gates),
            gates,
            np.empty_like(gates[:, 0]),
        )
        for is_end, prev_state, recurrent, step_gates, next_state in zip(
            inputs == END, *cache, strict=True
        ):
            prev_state[:] = state
            prev_state[is_end] = 0
            np.matmul(prev_state, layers.recurrent, out=recurrent)
            sigmoid_gates = step_gates[:2]
            candidate = step_gates[2]
            sigmoid_gates += recurrent[:2]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += step_gates[1] * recurrent[2]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, step_gates[0] * (prev_state - candidate), out=next_state
            )
        return cache

    def _backward(
        self,
        inputs: np.ndarray,
        cache: _ForwardCache,
        d_states: np.ndarray,
        gradient: _Layers,
    ) -> None:
        transposed = self._layers(self.weights).recurrent.transpose(0, 2, 1).copy()
        d_gates, d_state = np.empty_like(cache.gates), 0
        for step in reversed(range(len(inputs))):
            (update, reset, candidate), prev_state, d_step_gates = (
                cache.gates[step],
                cache.before[step],
                d_gates[step],
            )
            d_state = d_state + d_states[step]
            d_carry = d_state * update
            d_candidate = d_state - d_carry
            d_preactivation = d_candidate * (1 - candidate * candidate)
            np.multiply(
                2 * d_candidate * update, prev_state - candidate, out=d_step_gates[0]
            )
            np.multiply(d_preactivation, reset, out=d_step_gates[2])
            np.multiply(
                2 * d_step_gates[2] * (1 - reset),
                cache.recurrent[step, 2],
                out=d_step_gates[1],
            )
            gradient.recurrent[:] += prev_state.T @ d_step_gates
            d_state = d_carry + (d_step_gates @ transposed).sum(axis=0)
            d_state[inputs[step] == END] = 0
            d_step_gates[2] = d_preactivation

        # Scatter-add has a per-element overhead, so add each pair of floats as one complex number.
        complex_dtype = np.result_type(d_gates, np.complex64)
        n_pairs = self.hidden // 2
        indices = (
            np.arange(gradient.inputs.size // 2)
            .reshape(-1, n_pairs)
            .take(_gate_rows(inputs), axis=0)
        )
        np.add.at(
            gradient.inputs.view(complex_dtype).ravel(),
            indices.ravel(),
            d_gates.view(complex_dtype).ravel(),
        )

    def _outputs(
        self,
        states: np.ndarray,
        valid_indices: np.ndarray,
        targets: np.ndarray,
        gradient: _Layers | None = None,
        d_states: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the target log probability at each non-padding state. Fill `gradient` and `d_states` if given."""
        layers = self._layers(self.weights)
        order = np.argsort(targets, kind="stable")
        classes, class_offsets = np.divmod(targets[order], self.prior.shape[1])
        bounds = pairwise(
            np.searchsorted(classes, np.arange(len(self.prior) + 1)).tolist()
        )
        runs = [
            (class_id, slice(start, stop))
            for class_id, (start, stop) in enumerate(bounds)
            if start < stop
        ]
        features = np.ones((len(order), self.hidden + 1), states.dtype)
        features[:, :-1] = states.reshape(-1, self.hidden).take(
            valid_indices[order], axis=0
        )

        class_layer = _add_log_prior(layers.to_class[None], self.prior.sum(axis=1))
        log_probs, d_features = _softmax(
            class_layer,
            [(0, slice(None))],
            features,
            classes,
            gradient and gradient.to_class[None],
        )
        within_class = _softmax(
            _add_log_prior(layers.to_unit, self.prior),
            runs,
            features,
            class_offsets,
            gradient and gradient.to_unit,
        )
        if gradient:
            d_states.reshape(-1, self.hidden)[valid_indices[order]] = (
                d_features + within_class[1]
            )
        log_probs[order] = log_probs + within_class[0]
        return log_probs


def _gate_rows(inputs: np.ndarray) -> np.ndarray:
    """Return the row indices into the input weights, with shape (time step, gate, sequence)."""
    return 3 * inputs[:, None, :].astype(np.int64) + np.arange(3)[:, None]


def _add_log_prior(weights: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Return a copy of the output weights with the log of the normalised prior added to the bias."""
    biased, epsilon = weights.copy(), 1e-60
    biased[..., -1] += np.log(
        np.maximum(prior / (prior.sum(axis=-1, keepdims=True) + epsilon), epsilon)
    )
    return biased


def _softmax(
    layers: np.ndarray,
    runs: _Runs,
    features: np.ndarray,
    targets: np.ndarray,
    gradient: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """Return each target's log probability under the layer that `runs` assigns to its row.

    If `gradient` is given, fill it and also return the loss gradient with respect to the non-bias features.
    """
    scores = np.empty((layers.shape[1], len(targets)), layers.dtype)
    for layer_index, run in runs:
        np.matmul(layers[layer_index], features[run].T, out=scores[:, run])
    target_indices = targets.astype(np.int64) * len(targets) + np.arange(len(targets))
    logits = scores.take(target_indices)
    if gradient is None:
        return logits - np.log(np.exp(scores, out=scores).sum(axis=0)), None

    exp_sums = _fast_exp_inplace(scores).sum(axis=0)
    scores *= 1 / exp_sums
    scores.ravel()[target_indices] -= 1
    d_features = np.empty((len(targets), layers.shape[2] - 1), layers.dtype)
    for layer_index, run in runs:
        np.matmul(scores[:, run], features[run], out=gradient[layer_index])
        np.matmul(scores[:, run].T, layers[layer_index, :, :-1], out=d_features[run])
    return logits - np.log(exp_sums), d_features


def _fast_exp_inplace(scores: np.ndarray) -> np.ndarray:
    """Exponentiate in place. For float32, approximate the result by writing its bits directly (Schraudolph, 1999).

    The approximation is several times faster, and its 3% error is far below the noise in a window's gradient.
    """
    if scores.dtype != np.float32:
        return np.exp(scores, out=scores)
    scores *= 2**23 / math.log(2)
    scores += 2**23 * (127 - 0.043)
    np.maximum(scores.astype(np.int32), 0, out=scores.view(np.int32))
    return scores
