"""A toxicity classifier: a factorization machine (Rendle, 2010) over hashed terms.

Each term has a linear weight and a small latent vector, and each pair of terms in a text contributes the dot product of
their vectors. An insult and a group mention can therefore score higher together than separately, even if that pair never
occurred in the training data.

A term is a lowercased word with surrounding punctuation stripped, or a short byte prefix of one, so that inflected
forms share features. Feature selection keeps the terms associated with the label, plus the most frequent words as
interaction candidates. This prevents the remaining words in a long text from diluting or mimicking a toxic signal.
"""

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, log, xxhash64

from barflow.functions.columns import ColumnOrName
from barflow.llm.arrays import (
    binary_parts,
    hash_prefixes,
    offsets_of,
    ranges,
    row_numbers,
    row_sums,
    take_rows,
    to_numpy,
)
from barflow.llm.learning import SPARSE_ROW, Adam, SparseRows, sigmoid
from barflow.llm.sampling import sample_texts
from barflow.llm.staging import materialise
from barflow.llm.text import Words, text_chunks, text_udf, whole_text

_PUNCTUATION = string.punctuation + "«»“”‘’„…¡¿–—"
_SHORTEST_STEM, _LONGEST_STEM = 3, 9
_MAX_REPEATS = 4
# The prior shrinks weights below this scale toward zero and has little effect on larger ones.
_PRIOR_SCALE = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier. `weights[i]` holds the weight and factors of `terms[i]`; `weights[-1, 0]` is the bias."""

    terms: np.ndarray
    weights: np.ndarray

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that each text is toxic. Null and empty texts score as having no known terms."""
        return text_udf(self._score, "double", text)

    def _score(self, texts: pa.Array) -> pa.Array:
        rows = _term_values(self.terms, texts)
        weighted = self.weights[rows.columns] * rows.values[:, None]
        sums = row_sums(weighted, rows.offsets)
        squared_norms = row_sums((weighted[:, 1:] ** 2).sum(axis=1), rows.offsets)
        interactions = ((sums[:, 1:] ** 2).sum(axis=1) - squared_norms) / 2
        return pa.array(sigmoid(self.weights[-1, 0] + sums[:, 0] + interactions))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    factors: int = 4,
    max_terms: int = 2000,
    frequent_words: int = 128,
    sample_docs: int = 30_000,
    sample_bytes: int = 96 << 20,
) -> ToxicityModel:
    """Train a model on a size-limited sample of `docs` (doc_id, text) and `labels` (doc_id, toxic).

    Rows with a null ID, a null label or no text are ignored. A document is toxic if any of its labels is, and texts
    are deduplicated. Without labelled text, the model always scores 0.5. With `factors=0`, it reduces to logistic
    regression.
    """
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) > 0 AS toxic"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = broadcast(
        materialise(matched_labels.orderBy(xxhash64("doc_id")).limit(sample_docs))
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("toxic", whole_text())
    )
    sample = materialise(sample_texts(labelled_docs, sample_docs, sample_bytes))

    terms = _select_terms(sample, max_terms, frequent_words)
    features_col = text_udf(
        lambda texts: _term_values(terms, texts).to_arrow(), SPARSE_ROW, "text"
    )
    table = (
        sample.select("draw", "toxic", features_col.alias("row"))
        .toArrow()
        .sort_by("draw")
    )
    return ToxicityModel(
        terms,
        _fit(
            SparseRows.from_arrow(table["row"]),
            to_numpy(table["toxic"]),
            len(terms),
            factors,
        ),
    )


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct word's term hashes as a ragged array. Whole-word hashes are odd; stem hashes are even."""
    data, offsets = binary_parts(
        pc.utf8_lower(pc.utf8_trim(words.distinct, _PUNCTUATION))
    )
    lengths = np.diff(offsets)
    terms_per_word = (
        np.maximum(np.minimum(lengths, _LONGEST_STEM) - _SHORTEST_STEM + 1, 0) + 1
    )
    term_offsets = offsets_of(terms_per_word)
    term_lengths = ranges(np.full(len(lengths), _SHORTEST_STEM), terms_per_word)
    whole_word_indices = term_offsets[1:] - 1
    term_lengths[whole_word_indices] = lengths
    terms = (
        hash_prefixes(data, offsets, row_numbers(term_offsets), term_lengths).view(
            np.int64
        )
        & ~1
    )
    terms[whole_word_indices] |= 1
    return terms, term_offsets


def _count_in_texts(
    words: Words, columns: np.ndarray, offsets: np.ndarray
) -> SparseRows:
    """Build a sparse document-term count matrix from the column indices of each distinct word."""
    positions = np.flatnonzero(np.diff(offsets)[words.codes])
    matches, match_offsets = take_rows(columns, offsets, words.codes[positions])
    return SparseRows.counting(
        row_numbers(words.offsets)[positions][row_numbers(match_offsets)],
        matches,
        len(words.counts),
    )


def _term_values(vocabulary: np.ndarray, texts: pa.Array) -> SparseRows:
    words = Words.of(texts)
    terms, offsets = _terms(words)
    columns = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    term_counts = _count_in_texts(
        words, columns[columns >= 0], offsets_of(row_sums(columns >= 0, offsets))
    )
    return replace(
        term_counts, values=np.sqrt(np.minimum(term_counts.values, _MAX_REPEATS))
    )


def _select_terms(sample: DataFrame, max_terms: int, frequent_words: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"])
            terms, offsets = _terms(words)
            distinct_terms, columns = np.unique(terms, return_inverse=True)
            rows = _count_in_texts(words, columns, offsets)
            is_toxic = to_numpy(chunk["toxic"])[row_numbers(rows.offsets)]
            count_docs = partial(np.bincount, minlength=len(distinct_terms))
            counts = {
                "bad": count_docs(rows.columns[is_toxic]),
                "good": count_docs(rows.columns[~is_toxic]),
            }
            yield pa.record_batch({"term": distinct_terms, **counts})

    total_toxic, total_clean = sample.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    by_term = sample.mapInArrow(
        count_doc_frequencies, "term long, bad long, good long"
    ).groupBy("term")
    counts = materialise(
        by_term.agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).where(
            "bad + good > 1"
        )
    )

    n_toxic, n_clean = col("bad"), col("good")
    split_log_likelihood = _log_likelihood(n_toxic, n_clean) + _log_likelihood(
        total_toxic - n_toxic, total_clean - n_clean
    )
    g_statistic = 2 * (
        split_log_likelihood - _log_likelihood(lit(total_toxic), lit(total_clean))
    )
    # Larger samples have more terms that could correlate with the label by chance, so raise the G-test threshold.
    g_threshold = 2 * math.log1p(total_toxic + total_clean) + 2
    significant_terms = (
        counts.where(g_statistic >= g_threshold)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    frequent_terms = (
        counts.where("term & 1 = 1")
        .orderBy((n_toxic + n_clean).desc(), "term")
        .limit(frequent_words)
    )
    return np.unique(
        significant_terms.union(frequent_terms).toArrow()["term"].to_numpy()
    )


def _log_likelihood(n_toxic: Column, n_clean: Column) -> Column:
    """Return the log-likelihood of the class counts under their empirical frequencies."""
    toxic_term, clean_term, total_term = (
        n * log(greatest(n, lit(1))) for n in (n_toxic, n_clean, n_toxic + n_clean)
    )
    return toxic_term + clean_term - total_term


def _fit(
    rows: SparseRows,
    labels: np.ndarray,
    n_terms: int,
    factors: int,
    n_steps: int = 800,
    batch_size: int = 256,
) -> np.ndarray:
    """Minimise the logistic loss under Student's t priors, which are tighter for terms with high document frequency."""
    rng = np.random.default_rng(0)
    weights = np.zeros((n_terms + 1, factors + 1))
    weights[:-1, 1:] = rng.normal(0, 0.02, (n_terms, factors))
    weights[-1, 0] = np.log((labels.sum() + 1) / ((~labels).sum() + 1))
    if labels.all() or not labels.any():
        return weights * (np.arange(factors + 1) == 0)

    doc_frequency = np.bincount(rows.columns, minlength=n_terms + 1)[:, None] / len(
        labels
    )
    linear_penalty = (0.02 + 2 * doc_frequency + 3000 * doc_frequency**3) / len(labels)
    # Factors only grow from zero when their interaction gradient exceeds the penalty, so set it above the noise level.
    factor_penalty = 0.1 / len(labels) + 8 * doc_frequency / math.sqrt(len(labels))
    penalty = np.hstack([linear_penalty, *[factor_penalty] * factors])
    optimiser = Adam(weights, epsilon=1e-5)
    for step in range(n_steps):
        batch_indices = rng.integers(len(labels), size=batch_size)
        batch = rows.take(batch_indices)
        active_columns = np.flatnonzero(np.bincount(batch.columns))
        dense = np.zeros((batch_size, len(active_columns)))
        dense[
            row_numbers(batch.offsets), np.searchsorted(active_columns, batch.columns)
        ] = batch.values
        sums = dense @ weights[active_columns]
        squares = dense * dense
        latent_vectors = weights[active_columns, 1:]
        interactions = (
            (sums[:, 1:] ** 2).sum(axis=1) - squares @ (latent_vectors**2).sum(axis=1)
        ) / 2
        errors = (
            sigmoid(weights[-1, 0] + sums[:, 0] + interactions) - labels[batch_indices]
        ) / batch_size

        gradient, sums[:, 0] = (
            penalty * weights / (1 + (weights / _PRIOR_SCALE) ** 2),
            1,
        )
        gradient[active_columns] += dense.T @ (sums * errors[:, None])
        gradient[active_columns, 1:] -= latent_vectors * (errors @ squares)[:, None]
        gradient[-1, 0] = errors.sum()
        optimiser.step(
            gradient, np.array([0.1] + [0.02] * factors) * (1 - step / n_steps)
        )
    return weights
