"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's emission scores come from hashed features: its affixes, its byte trigrams, and the languages whose lexicon
contains it. Learnt transition scores model language switches, and forward-backward (see `crf`) combines the two, so an
ambiguous word takes its neighbours' language while a foreign sentence is still detected. Corpora only have
document-level labels, so code-switched training sequences are spliced from passages of different documents.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from barflow.functions.columns import ColumnOrName
from barflow.llm.arrays import (
    binary_parts,
    contiguous,
    hash_prefixes,
    hash_rows,
    hash_strings,
    hash_windows,
    list_array,
    splitmix64,
    offsets_of,
    find_sorted_indices,
    ranges,
    row_sums,
)
from barflow.llm.crf import forward_backward
from barflow.llm.learning import Adam
from barflow.llm.sampling import sample_texts
from barflow.llm.text import Words, text_udf, whole_text

UNDETERMINED = "und"
_BUCKETS = 1 << 17
_AFFIX_BYTES = np.array([2, 3, 4, 6])
_LEXICON_WORDS, _LEXICON_LEAST_USES = 5000, 3
_PASSAGE_WORDS, _SEQUENCES_PER_STEP = 24, 128
_PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<lang: string, words: long>>>"


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of frequent words, each with a signature of its languages. A trailing 0 covers unknown words."""

    words: np.ndarray
    signatures: np.ndarray

    @staticmethod
    def of(hashes: np.ndarray, labels: np.ndarray) -> "Lexicon":
        """Build a lexicon from the hash and language label of every word in the training texts."""
        frequent_words = [np.zeros(0, np.uint64)]
        language_hashes = [np.zeros(0, np.uint64)]
        for language in np.unique(labels):
            words, counts = np.unique(hashes[labels == language], return_counts=True)
            top_k = np.argsort(-counts, kind="stable")[
                : min(_LEXICON_WORDS, np.sum(counts >= _LEXICON_LEAST_USES))
            ]
            frequent_words.append(words[top_k])
            language_hashes.append(splitmix64(np.full(len(top_k), language)))
        words, word_indices = np.unique(
            np.concatenate(frequent_words), return_inverse=True
        )
        signatures = np.zeros(len(words) + 1, np.uint64)
        np.add.at(signatures, word_indices, np.concatenate(language_hashes))
        return Lexicon(words, signatures)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted CRF over `languages`, with feature weights `weights[y, bucket]` and scores `transitions[x, y]`."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, text: ColumnOrName = "text") -> Column:
        """Return a struct of the full text's dominant `lang`, its `score`, and its single-language `spans`.

        Only words containing a letter are labelled and counted. The score is the expected fraction of those words in
        the dominant language; ties go to the language that sorts first. A text that is null or has no letters is `und`
        with score 0 and no spans, as is every text if the model has no languages.
        """
        return text_udf(self._predict, _PREDICTION_SCHEMA, text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        words = _letter_words(texts)
        words = words.only(np.full(len(words.distinct), bool(self.languages)))
        emissions = self._emissions(
            *_features(words.distinct, self.lexicon), len(words.distinct)
        )
        marginals, _ = forward_backward(
            emissions[words.codes], words.offsets, self.transitions
        )
        proportions = (
            row_sums(marginals.astype(np.float64), words.offsets)
            / np.maximum(words.counts, 1)[:, None]
        )

        names = pa.array([*self.languages, UNDETERMINED])
        labels = marginals.argmax(axis=1)
        bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, words.offsets)
        spans = pa.StructArray.from_arrays(
            [names.take(labels[bounds[:-1]]), np.diff(bounds)], ["lang", "words"]
        )
        fields = {
            "lang": names.take(
                np.where(
                    words.counts > 0, proportions.argmax(axis=1), len(self.languages)
                )
            ),
            "score": np.minimum(proportions.max(axis=1), 1),
            "spans": list_array(spans, np.searchsorted(bounds, words.offsets)),
        }
        return pa.record_batch(fields).to_struct_array()

    def _emissions(
        self, word_indices: np.ndarray, buckets: np.ndarray, n_words: int
    ) -> np.ndarray:
        return np.column_stack(
            [np.bincount(word_indices, row[buckets], n_words) for row in self.weights]
        ).astype(np.float32)


def fit_language_identifier(
    docs: DataFrame,
    *,
    sample_docs: int = 4000,
    sample_bytes: int = 6 << 20,
    steps: int = 200
) -> LanguageIdentifier:
    """Fit the CRF on a language-balanced sample of (text, lang) rows, capped at `sample_docs` and `sample_bytes`.

    Rows with a null lang or no letters in the text are ignored, and duplicate rows count once.
    """
    labelled = docs.where("lang IS NOT NULL").select(whole_text(), "lang")
    sample = (
        sample_texts(labelled, sample_docs, sample_bytes, per="lang")
        .toArrow()
        .sort_by("draw")
    )
    words = _letter_words(sample["text"])
    non_empty = np.flatnonzero(words.counts)
    words = words.of_texts(non_empty)
    languages, text_labels = np.unique(
        contiguous(sample["lang"]).take(non_empty).to_pylist(), return_inverse=True
    )
    labels = np.repeat(text_labels, words.counts)
    n_labels = max(len(languages), 1)

    lexicon = Lexicon.of(
        hash_strings(_normalise_words(words.distinct))[words.codes], labels
    )
    weights = np.zeros((n_labels, _BUCKETS), np.float32)
    transitions = np.zeros((n_labels, n_labels), np.float32)
    model = LanguageIdentifier(tuple(languages.tolist()), lexicon, weights, transitions)
    rng = np.random.default_rng(0)
    weight_optimiser = Adam(weights, 1e-4)
    transition_optimiser = Adam(transitions)
    for step in range(steps if n_labels > 1 else 0):
        positions, offsets = _spliced_sequences(words, rng)
        targets, (word_indices, buckets) = labels[positions], _features(
            words.distinct.take(words.codes[positions]), lexicon
        )
        # The gradient of the negative log-likelihood is the expected counts minus the observed counts.
        emission_grad, transition_grad = forward_backward(
            model._emissions(word_indices, buckets, len(targets)), offsets, transitions
        )
        emission_grad[np.arange(len(targets)), targets] -= 1
        next_positions = ranges(offsets[:-1] + 1, np.diff(offsets) - 1)
        np.subtract.at(
            transition_grad, (targets[next_positions - 1], targets[next_positions]), 1
        )

        weight_grad = np.array(
            [
                np.bincount(buckets, grad[word_indices], _BUCKETS)
                for grad in emission_grad.T
            ],
            np.float32,
        )
        weight_optimiser.step(weight_grad / len(targets), 0.05 * (1 - step / steps))
        transition_optimiser.step(
            transition_grad / len(targets), 0.1 * (1 - step / steps)
        )
    return model


def _letter_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    words = Words.of(texts)
    return words.only(words.matching(r"\pL"))


def _normalise_words(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.ascii_trim(words, string.punctuation))


def _features(words: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Extract hashed features, returning the word index and hash bucket of each."""
    data, offsets = binary_parts(_normalise_words(words))
    lengths = np.diff(offsets)
    indices = np.arange(len(words))
    affix_rows = np.repeat(indices, len(_AFFIX_BYTES))
    affix_lengths = np.minimum.outer(lengths, _AFFIX_BYTES).ravel()
    prefixes = hash_prefixes(data, offsets, affix_rows, affix_lengths)
    suffixes = ~hash_prefixes(
        data[::-1],
        len(data) - offsets[::-1],
        len(words) - 1 - affix_rows,
        affix_lengths,
    )
    trigram_counts = np.maximum(lengths - 2, 0)
    trigrams = hash_windows(data.astype(np.uint64), 3)[
        ranges(offsets[:-1], trigram_counts)
    ]
    lexicon_features = splitmix64(
        lexicon.signatures[find_sorted_indices(lexicon.words, hash_rows(data, offsets))]
    )

    word_indices = np.concatenate(
        [affix_rows, affix_rows, np.repeat(indices, trigram_counts), indices]
    )
    return word_indices, (
        np.concatenate([prefixes, suffixes, trigrams, lexicon_features]) % _BUCKETS
    ).view(np.int64)


def _spliced_sequences(
    words: Words, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample sequences of two passages each from random texts, as a ragged array of word positions."""
    text_indices = rng.integers(len(words.counts), size=2 * _SEQUENCES_PER_STEP)
    lengths = np.minimum(
        rng.integers(1, _PASSAGE_WORDS + 1, len(text_indices)),
        words.counts[text_indices],
    )
    starts = words.offsets[text_indices] + rng.integers(
        words.counts[text_indices] - lengths + 1
    )
    return ranges(starts, lengths), offsets_of(lengths)[::2]
