"""A weakly supervised quality classifier that requires no manual labels.

1. Overlapping heuristic labelling functions vote on every document: good, bad, or abstain.
2. Expectation-maximisation estimates each function's accuracy from their agreement (Dawid and Skene, 1979). It needs
   only the document count per vote pattern, which is aggregated over the whole corpus.
3. A linear model over hashed features is trained on the posterior labels of a bounded sample, so it generalises to
   documents on which the labelling functions abstain.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from barflow.functions.columns import ColumnOrName
from barflow.llm.arrays import (
    binary_array,
    binary_parts,
    hash_rows,
    splitmix64,
    offsets_of,
    row_numbers,
    row_sums,
    to_numpy,
)
from barflow.llm.learning import SPARSE_ROW, Adam, SparseRows, sigmoid
from barflow.llm.sampling import sample_texts
from barflow.llm.text import Words, text_udf

GOOD, ABSTAIN, BAD = 1, 0, -1
# There are at most 3 ** len(labellers) vote patterns, which bounds the number of rows collected to the driver.
MAX_LABELLING_FUNCTIONS = 12
_BUCKETS = 1 << 16
# Smoothing term added to the word count in ratios, so that very short texts do not produce extreme values.
_DAMPING_WORDS = 10
_SYMBOLS = list(b"!#$%&*<=>\\^_`{|}~")


@dataclass(frozen=True)
class LabellingFunction:
    """Votes on the ratio of words flagged by `count`: good below `good_below`, bad above `bad_above`, else abstain."""

    name: str
    count: Callable[[Words], np.ndarray]
    good_below: float
    bad_above: float

    def vote(self, words: Words) -> np.ndarray:
        ratio = self.count(words) / (words.counts + _DAMPING_WORDS)
        return np.select(
            [ratio < self.good_below, ratio > self.bad_above], [GOOD, BAD], ABSTAIN
        )


def _count_words_with_symbols(words: Words) -> np.ndarray:
    data, offsets = binary_parts(words.distinct)
    return words.total(row_sums(np.isin(data, _SYMBOLS), offsets) > 0)


def _count_non_alphabetic_words(words: Words) -> np.ndarray:
    return words.total(
        ~to_numpy(pc.utf8_is_alpha(pc.utf8_trim(words.distinct, ".,;:?\"'()")))
    )


def _count_words_without_letters(words: Words) -> np.ndarray:
    return words.total(~words.matching(r"\pL"))


def _count_uppercase_words(words: Words) -> np.ndarray:
    return words.total(to_numpy(pc.utf8_is_upper(words.distinct)))


def _count_consecutive_repeats(words: Words) -> np.ndarray:
    return row_sums(words.like_previous(), words.offsets)


def _count_words_in_repeated_phrases(words: Words) -> np.ndarray:
    return row_sums(words.in_repeated_window(4), words.offsets)


def _count_overused_words(words: Words) -> np.ndarray:
    """Count occurrences of words that each make up more than a sixth of their text."""
    freqs = SparseRows.counting(
        row_numbers(words.offsets), words.codes, len(words.counts)
    )
    return row_sums(
        freqs.values
        * (6 * (freqs.values - 2) > words.counts[row_numbers(freqs.offsets)]),
        freqs.offsets,
    )


def _count_alternating_repeats(words: Words) -> np.ndarray:
    """Count words that match the word two positions earlier, such as list separators."""
    text_indices = row_numbers(words.offsets)
    is_repeat = np.zeros(len(words.codes), bool)
    is_repeat[2:] = (words.codes[2:] == words.codes[:-2]) & (
        text_indices[2:] == text_indices[:-2]
    )
    return row_sums(is_repeat, words.offsets)


STANDARD_LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", _count_words_with_symbols, 0.05, 0.25),
    LabellingFunction("odd_words", _count_non_alphabetic_words, 0.1, 0.3),
    LabellingFunction("no_letters", _count_words_without_letters, 0.1, 0.3),
    LabellingFunction("capitals", _count_uppercase_words, 0.1, 0.4),
    LabellingFunction("stutter", _count_consecutive_repeats, 0.05, 0.25),
    LabellingFunction("repeated_phrases", _count_words_in_repeated_phrases, 0.2, 0.6),
    LabellingFunction("overused_words", _count_overused_words, 0.05, 0.3),
    LabellingFunction("echo", _count_alternating_repeats, 0.08, 0.25),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labelling function's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @staticmethod
    def fit(
        votes: np.ndarray, counts: np.ndarray, iterations: int = 200
    ) -> "LabelModel":
        """Fit the model to vote patterns and their counts using expectation-maximisation.

        Pseudo-counts that assume mostly correct votes prevent the two classes from swapping or collapsing into one
        when the corpus has almost no bad documents.
        """
        voted_good = votes == GOOD
        voted_bad = votes == BAD
        voted = votes != ABSTAIN
        posterior = 0.3 ** voted_bad.sum(axis=1)
        for _ in range(iterations):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            model = LabelModel(
                (good_counts.sum() + 8) / (counts.sum() + 10),
                (good_counts @ voted_good + 49.5) / (good_counts @ voted + 50),
                (bad_counts @ voted_bad + 5) / (bad_counts @ voted + 10),
            )
            posterior = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, given each row of votes."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A linear classifier and the label model that produced its training labels. The last weight is the bias."""

    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the full text is good, or 0 if it is null or has no words."""
        return text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        weight_sums = row_sums(
            sum(self.weights[buckets] for buckets in _hashed_features(words)),
            words.offsets,
        )
        return pa.array(
            sigmoid(self.weights[-1] + weight_sums / (words.counts + _DAMPING_WORDS))
            * (words.counts > 0)
        )


def fit_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = STANDARD_LABELLING_FUNCTIONS,
    *,
    sample_docs: int = 8000,
    sample_bytes: int = 20 << 20,
) -> QualityClassifier:
    """Fit a quality classifier using only the `text` column of `docs`.

    The linear model is trained on at most `sample_docs` texts and `sample_bytes` bytes. Null and empty texts are
    ignored. Duplicate rows all count towards the label model but are deduplicated in the sample. If there is no
    training text, the classifier falls back to the label model's prior.
    """
    if not 0 < len(labellers) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there must be from 1 to {MAX_LABELLING_FUNCTIONS} labellers")

    def compute_votes(texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        votes = np.column_stack(
            [labeller.vote(words) for labeller in labellers]
        ).astype(np.int8)
        return binary_array(votes.ravel(), np.arange(len(texts) + 1) * len(labellers))

    def decode_votes(table: pa.Table) -> np.ndarray:
        return binary_parts(table["votes"], np.int8)[0].reshape(-1, len(labellers))

    texts = docs.select("text").where("text <> ''")
    votes = text_udf(compute_votes, "binary", "text").alias("votes")
    pattern_counts = (
        texts.select(votes).groupBy("votes").count().toArrow().sort_by("votes")
    )
    label_model = LabelModel.fit(
        decode_votes(pattern_counts), pattern_counts["count"].to_numpy()
    )

    sample = sample_texts(texts, sample_docs, sample_bytes)
    sample = (
        sample.select(
            "draw",
            votes,
            text_udf(_feature_frequencies, SPARSE_ROW, "text").alias("row"),
        )
        .toArrow()
        .sort_by("draw")
    )
    targets = label_model.posterior(decode_votes(sample))
    weights = _fit_linear(
        SparseRows.from_arrow(sample["row"]), targets, label_model.good_share
    )
    return QualityClassifier(label_model, weights)


def _hashed_features(words: Words) -> list[np.ndarray]:
    """Return the hash buckets of each word's features: the word, its shape, its shape bigram and repetition flags."""
    data, offsets = binary_parts(words.distinct)
    is_punctuation = (data < 128) & ~np.isin(
        data, [code for code in range(128) if chr(code).isalnum()]
    )
    punctuation_hashes = hash_rows(
        data[is_punctuation], offsets_of(row_sums(is_punctuation, offsets))
    )
    case_flags = to_numpy(pc.utf8_is_lower(words.distinct)) + 2 * to_numpy(
        pc.utf8_is_upper(words.distinct)
    )
    shapes = splitmix64(punctuation_hashes + case_flags.astype(np.uint64))[words.codes]

    prev_shapes = np.roll(shapes, 1)
    prev_shapes[words.offsets[:-1][words.counts > 0]] = 0
    repeat_hashes = splitmix64(words.like_previous() + 2 * words.in_repeated_window(4))
    features = (
        hash_rows(data, offsets)[words.codes],
        shapes,
        splitmix64(shapes + 3 * prev_shapes),
        repeat_hashes,
    )
    return [(feature % _BUCKETS).view(np.int64) for feature in features]


def _feature_frequencies(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    buckets = _hashed_features(words)
    rows = SparseRows.counting(
        np.tile(row_numbers(words.offsets), len(buckets)),
        np.concatenate(buckets),
        len(texts),
    )
    return replace(
        rows,
        values=rows.values / (words.counts + _DAMPING_WORDS)[row_numbers(rows.offsets)],
    ).to_arrow()


def _fit_linear(
    features: SparseRows,
    targets: np.ndarray,
    prior: float,
    steps: int = 400,
    batch_size: int = 128,
) -> np.ndarray:
    """Fit a logistic regression on soft labels with weak L2 regularisation."""
    weights = np.zeros(_BUCKETS + 1)
    rng = np.random.default_rng(0)
    weights[-1] = np.log(prior / (1 - prior))
    optimiser = Adam(weights, epsilon=1e-4)
    for step in range(steps if len(targets) else 0):
        indices = rng.integers(len(targets), size=batch_size)
        batch = features.take(indices)
        errors = (
            sigmoid(
                weights[-1]
                + row_sums(weights[batch.columns] * batch.values, batch.offsets)
            )
            - targets[indices]
        )
        gradient_sum = np.bincount(
            batch.columns,
            batch.values * errors[row_numbers(batch.offsets)],
            len(weights),
        )
        gradient = gradient_sum / batch_size + 1e-5 * weights
        gradient[-1] = errors.mean()
        optimiser.step(gradient, 0.3 * (1 - step / steps))
    return weights
