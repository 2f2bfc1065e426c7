"""Score documents by their likelihood under a recurrent language model trained on the corpus.

A token is a word with A-Z lower-cased, or the end-of-document marker. Its probability has three factors:

    P(class | history) * P(unit | class, history) * P(token | unit)

The first two come from a `gru`. A unit is either a frequent word or a bucket of all other words with the same prefix.
The third is the token's relative frequency within its unit, from exact counts over the full vocabulary, which is never
collected on one node (see `corpus_counts`). The network is trained on every training document: each task trains a
replica on its own partition, and the replicas are averaged after each shard of the corpus.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    left,
    length,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from barflow.llm.arrays import hash_strings, list_parts, row_sums, to_numpy
from barflow.llm.corpus_counts import with_corpus_counts
from barflow.llm.gru import END, Gru
from barflow.llm.learning import Adam
from barflow.llm.sampling import sample_texts
from barflow.llm.staging import materialise
from barflow.llm.text import Words, text_chunks, whole_text

SMOOTHING = 0.5
_OTHER_UNIT_ID = 1
_STEM_LETTERS = 3
_MAX_UNIT_WORD_LENGTH = 64
_PARTIAL_SUMS = 64
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class UnitVocabulary:
    """The model's units in id order: `END`, a catch-all for other words, frequent `words`, and frequent `stems`.

    `masses` holds the total smoothed token count of each unit. A multi-word unit also includes one unseen word.
    """

    words: pa.Array
    stems: pa.Array
    masses: np.ndarray
    documents: int
    tokens: int
    distinct_tokens: int

    def of_distinct(self, words: Words) -> np.ndarray:
        """Return the unit id of each distinct word."""
        word_indices = pc.index_in(words.distinct, self.words)
        stem_indices = pc.index_in(
            pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LETTERS), self.stems
        )
        unit_ids = pc.add(
            pc.coalesce(word_indices, pc.add(stem_indices, len(self.words))),
            _OTHER_UNIT_ID + 1,
        )
        return (
            unit_ids.fill_null(_OTHER_UNIT_ID)
            .to_numpy()
            .astype(np.min_scalar_type(len(self.masses)))
        )

    def spell(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts as a flat array of unit ids with `END` after each text, and return it with its offsets."""
        unit_ids = np.insert(
            self.of_distinct(words)[words.codes], words.offsets[1:], END
        )
        return unit_ids, words.offsets + np.arange(len(words.offsets))


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    *,
    hidden: int = 16,
    classes: int = 32,
    units_per_class: int = 32,
    n_shards: int = 2,
    warm_up_bytes: int = 2 << 20,
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score the full text of every document.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10 probability
    under a unigram model with add-0.5 smoothing) and score (log10 probability under the recurrent model).

    Training runs for one epoch, split into `n_shards` shards. A warm-up on a sample of `warm_up_bytes` first gives the
    tasks a shared initialisation, without which their networks could not be averaged. Scores vary slightly with
    partitioning.

    A null or blank text is a single end token. Each input row produces one output row and counts in training, even if
    it is a duplicate or has a null id. A null `held_out` is treated as false. Without training rows, no token is known.
    """
    is_held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = docs.select(
        col("doc_id").cast("long"), is_held_out.alias("held_out"), whole_text()
    )
    train_docs = texts.where("NOT held_out")

    units = build_unit_vocabulary(train_docs, classes * units_per_class)
    network = Gru.untrained(
        units.masses.reshape(classes, -1) / units.masses.sum(), hidden
    )
    sample = (
        sample_texts(train_docs.select("text"), warm_up_bytes // 500, warm_up_bytes)
        .toArrow()
        .sort_by("draw")
    )
    optimiser, (warm_up_ids, _) = Adam(network.weights, 1e-6), units.spell(
        _tokenize(sample)
    )
    for _ in range(2):
        network.train(warm_up_ids, optimiser, rate=0.02, lane_length=4096)
    for shard in range(n_shards):
        network = _train_in_parallel(
            network,
            units,
            train_docs.where(pmod(xxhash64("doc_id"), n_shards) == shard),
        )

    score_fn = partial(_score_block, units, network)
    return with_corpus_counts(
        texts, _training_counts, score_fn, _SCORE_SCHEMA, exact=True, by_length=True
    )


def build_unit_vocabulary(train_docs: DataFrame, n_units: int) -> UnitVocabulary:
    """Build the vocabulary: the top words get a quarter of the units, followed by the top stems of the other words."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in map(_tokenize, text_chunks(batches)):
            yield pa.record_batch(
                {"word": words.distinct, "n": np.bincount(words.codes)}
            )

    partial_counts = train_docs.select("text").mapInArrow(
        count_words, "word string, n long"
    )
    vocab = materialise(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    ).withColumn("mass", col("n") + SMOOTHING)
    short_words = vocab.where(length("word") <= _MAX_UNIT_WORD_LENGTH)
    top_words = short_words.orderBy(desc("n"), "word").limit(n_units // 4).collect()
    words = [row.word for row in top_words]
    by_stem = vocab.where(~col("word").isin(words)).groupBy(
        left("word", lit(_STEM_LETTERS)).alias("stem")
    )
    ranked_stems = by_stem.agg(F.sum("mass").alias("mass")).orderBy(
        desc("mass"), "stem"
    )
    top_stems = ranked_stems.limit(n_units - len(words) - _OTHER_UNIT_ID - 1).collect()

    n_docs, (n_distinct, n_words) = (
        train_docs.count(),
        vocab.selectExpr("count(*)", "coalesce(sum(n), 0)").first(),
    )
    top_masses = [row.mass for row in top_words + top_stems]
    other_mass = n_words + SMOOTHING * n_distinct - sum(top_masses)
    masses = np.array([n_docs + SMOOTHING, other_mass + SMOOTHING, *top_masses])
    masses[len(masses) - len(top_stems) :] += SMOOTHING
    return UnitVocabulary(
        pa.array(words, pa.string()),
        pa.array([row.stem for row in top_stems], pa.string()),
        np.pad(masses, (0, n_units - len(masses))),
        n_docs,
        n_words + n_docs,
        n_distinct + bool(n_docs),
    )


def _tokenize(rows: pa.Table | pa.RecordBatch) -> Words:
    return Words.of(pc.ascii_lower(rows["text"]))


def _train_in_parallel(network: Gru, units: UnitVocabulary, docs: DataFrame) -> Gru:
    """Train a replica of the network on each partition and return their average, weighted by token count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = replace(network, weights=network.weights.copy())
        optimiser = Adam(replica.weights, 1e-6)
        n_tokens = 0
        for chunk in text_chunks(batches):
            unit_ids, _ = units.spell(_tokenize(chunk))
            replica.train(unit_ids, optimiser, rate=0.005, lane_length=2048)
            n_tokens += len(unit_ids)
        if n_tokens:
            yield pa.record_batch(
                {"sums": [np.append(replica.weights, 1).astype(np.float64) * n_tokens]}
            )

    def sum_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"sums": [sum(map(_column_sums, batches))]})

    scaled_weights = docs.select("text").mapInArrow(
        train_partition, "sums array<double>"
    )
    by_bucket = scaled_weights.withColumn(
        "part", spark_partition_id() % _PARTIAL_SUMS
    ).groupBy("part")
    partial_sums = by_bucket.applyInArrow(sum_weights, "sums array<double>").toArrow()
    if not len(partial_sums):
        return network
    sums = _column_sums(partial_sums)
    return replace(network, weights=(sums[:-1] / sums[-1]).astype(np.float32))


def _column_sums(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return list_parts(rows["sums"])[0].reshape(len(rows), -1).sum(axis=0)


def _training_counts(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    words = _tokenize(block)
    keys, key_indices = np.unique(hash_strings(words.distinct), return_inverse=True)
    is_training = np.repeat(~to_numpy(block["held_out"]), words.counts)
    return keys, np.bincount(key_indices[words.codes[is_training]], minlength=len(keys))


def _score_block(
    units: UnitVocabulary, network: Gru, block: pa.Table, totals: np.ndarray
) -> pa.Table:
    words = _tokenize(block)
    counts = totals[np.unique(hash_strings(words.distinct), return_inverse=True)[1]]
    log_masses = words.total(np.log10(counts + SMOOTHING)) + math.log10(
        units.documents + SMOOTHING
    )
    unit_ids, offsets = units.spell(words)
    within_unit_log_probs = log_masses - row_sums(
        np.log10(np.maximum(units.masses, SMOOTHING))[unit_ids], offsets
    )
    unigram_total = units.tokens + SMOOTHING * (units.distinct_tokens + 1)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": words.counts + 1,
            "n_known": words.total(counts > 0) + bool(units.documents),
            "train_tokens": np.full(len(block), units.tokens),
            "base_score": log_masses - (words.counts + 1) * math.log10(unigram_total),
            "score": within_unit_log_probs
            + network.log_probabilities(unit_ids, offsets) / math.log(10),
        }
    )
