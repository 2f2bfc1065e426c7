"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

import numpy as np

from barflow.llm.arrays import offsets_of, ranges, row_numbers


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the marginal probability of each label at each position, and the expected count of each transition.

    `scores[i, y]` is the log potential of label y at position i of a ragged array of sequences, and
    `transitions[x, y]` that of y following x. Positions are arranged in time-major order, longest sequence first, so
    one matrix product advances all active sequences. Normalizing at every step prevents underflow and overflow.
    """
    lengths = np.diff(offsets)
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    step_offsets = offsets_of(batch_sizes)
    indices = offsets[np.argsort(-lengths, kind="stable")][
        ranges(np.zeros_like(batch_sizes), batch_sizes)
    ] + row_numbers(step_offsets)

    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))[indices]
    exp_transitions = np.exp(transitions)
    forward = np.empty_like(potentials)
    backward = np.ones_like(potentials)
    bounds = step_offsets.tolist()
    ones = np.ones((len(exp_transitions), 1), potentials.dtype)
    for step, (start, stop) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        belief = potentials[start:stop]
        if step:
            belief = belief * forward[
                bounds[step - 1] : bounds[step - 1] + stop - start
            ].dot(exp_transitions)
        np.divide(belief, belief.dot(ones), out=forward[start:stop])
    for step in range(len(batch_sizes) - 1, 0, -1):
        prev_start, start, stop = bounds[step - 1 : step + 2]
        belief = (potentials[start:stop] * backward[start:stop]).dot(exp_transitions.T)
        np.divide(
            belief,
            belief.dot(ones),
            out=backward[prev_start : prev_start + stop - start],
        )

    first_step_end = batch_sizes[:1].sum()
    src_weights = forward[ranges(step_offsets[:-2], batch_sizes[1:])]
    dst_weights = potentials[first_step_end:] * backward[first_step_end:]
    transition_counts = exp_transitions * (
        (src_weights / ((src_weights @ exp_transitions * dst_weights) @ ones)).T
        @ dst_weights
    )
    forward *= backward
    backward[indices] = forward / (forward @ ones)
    return backward, transition_counts
