"""Query entry points for the corpus operators. Each takes (spark, data_dir) and returns a DataFrame.

The data directory contains `documents` (doc_id, text, lang), `labels` (doc_id, toxic), `pages` (page_id, url, html) and
`embeddings` (vec_id, embedding) as `<table>.parquet`. Every query processes its entire input table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from barflow.llm import quality_rules
from barflow.llm.byte_bpe import ByteBpe, encode_documents
from barflow.llm.embedding_dedup import embedding_near_duplicates
from barflow.llm.html_extraction import fit_block_tree, layout_examples, main_text
from barflow.llm.jaccard_join import jaccard_join
from barflow.llm.language_id import fit_language_identifier
from barflow.llm.language_model import score_documents
from barflow.llm.packing import pack_pieces, token_pieces
from barflow.llm.quality_classifier import fit_quality_classifier
from barflow.llm.tokens import tokenizer_file
from barflow.llm.toxicity import fit_toxicity_model
from barflow.sources.tables import table_path

QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.7


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def in_fold(n_folds: int, fold: int) -> Column:
    """Flag held-out documents, where the CRC-32 of the id string modulo `n_folds` is `fold`. False for null ids."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def ngram_jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and link count, at 0.9 Jaccard similarity of 3-word shingles."""
    return jaccard_join(read_corpus_table(spark, data_dir), width=3, threshold=0.9)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the weakly supervised quality classifier and flag those that meet the threshold."""
    docs = read_corpus_table(spark, data_dir)
    scored = docs.select("doc_id", fit_quality_classifier(docs).score().alias("score"))
    return scored.withColumn("kept", col("score") >= QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels from two of three folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = docs.select("doc_id", held_out, model.score().alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and recurrent models trained on four of five folds."""
    return score_documents(read_corpus_table(spark, data_dir), in_fold(5, 1))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = ByteBpe.from_file(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return encode_documents(
        read_corpus_table(spark, data_dir), codec, with_decoded=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language, its share and the language switch count. Trains on three of four folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = docs.select(
        "doc_id",
        held_out,
        fit_language_identifier(docs.where(~held_out)).predict().alias("found"),
    )
    n_switches_expr = "greatest(size(found.spans) - 1, 0) AS n_switches"
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", n_switches_expr
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences and return the position of every piece."""
    return packing_manifest(read_corpus_table(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack document pieces, replacing their token ids with a checksum to avoid shuffling the ids."""
    pieces = token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    text = main_text(fit_block_tree(layout_examples(spark)))
    extracted = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate component, link count and keep flag, at 0.95 cosine similarity."""
    return embedding_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    report = (
        quality_rules.n_words,
        quality_rules.word_chars,
        quality_rules.n_symbols,
        quality_rules.n_dup_lines,
        quality_rules.n_repeat_words,
    )
    rule_results = quality_rules.apply_rules(
        read_corpus_table(spark, data_dir), report=report
    )
    base_failed_expr = (
        "n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed"
    )
    return rule_results.selectExpr(
        "* EXCEPT (kept, rejected_by)", base_failed_expr, "kept"
    )
