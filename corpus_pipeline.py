"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and fits any model it needs on its own input. The filtering stages preserve all
columns; the final stage returns the packing manifest. `run` materialises each stage's output to shared storage, so
losing an executor never triggers recomputation of an earlier stage. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from barflow.llm.jaccard_join import drop_near_duplicates
from barflow.llm.language_id import fit_language_identifier
from barflow.llm.quality_classifier import fit_quality_classifier
from barflow.llm.queries import QUALITY_THRESHOLD, packing_manifest, read_corpus_table
from barflow.llm.staging import materialise

MIN_LANGUAGE_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by weakly supervised quality score, dropping null and blank texts too. Duplicates get the same score."""
    return docs.where(fit_quality_classifier(docs).score() >= QUALITY_THRESHOLD)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters, or in which no language accounts for at least half of the words.

    The `lang` column is used only for training. If there are no training labels, all documents with a letter are kept.
    """
    identifier = fit_language_identifier(docs)
    if not identifier.languages:
        return docs.where(docs["text"].rlike(r"\p{L}"))
    return docs.where(identifier.predict()["score"] >= MIN_LANGUAGE_SHARE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by doc_id and by 5-word shingle Jaccard similarity >= 0.8, keeping each cluster's lowest doc_id."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence. Null text is encoded as a single end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("language_id", keep_clear_language),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
