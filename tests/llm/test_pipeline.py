"""Stage-by-stage pipeline tests on a corpus containing documents for each filter to drop."""

import random

import corpus_pipeline
from barflow.llm.staging import materialise
from tests.llm.corpus import SYLLABLES, generate_low_quality_text, generate_prose, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"


def test_each_stage_drops_only_expected_documents(spark):
    rng = random.Random(1)
    clean = [
        (generate_prose(rng, rng.randrange(150, 300), lang), lang)
        for lang in list(SYLLABLES) * 40
    ]
    rows_by_outcome = {
        "kept": [*clean, (generate_prose(rng, 3_000), None)],
        "quality_classifier": [
            *((generate_low_quality_text(rng, variant), "aa") for variant in range(24)),
            (None, None),
            (" ", "aa"),
        ],
        "language_id": [
            ("12 34 56", "aa"),
            (" ".join(generate_prose(rng, 30, lang) for lang in SYLLABLES), None),
        ],
        "ngram_jaccard_join": [
            *[clean[0]] * 30,
            *((f"{text} Ka ki.", lang) for text, lang in clean[:9]),
        ],
    }
    outcomes = [outcome for outcome, rows in rows_by_outcome.items() for _ in rows]
    rows = [
        (doc_id, *row) for doc_id, row in enumerate(sum(rows_by_outcome.values(), []))
    ]
    docs = source_df = table(spark, [*rows, rows[3]], DOCUMENTS_SCHEMA)

    expected_ids = set(range(len(rows)))
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, ""))
        expected_ids -= {
            doc_id for doc_id, outcome in enumerate(outcomes) if outcome == name
        }
        assert {
            row.doc_id for row in docs.select("doc_id").collect()
        } == expected_ids, name
        assert docs.dtypes == source_df.dtypes or name == "best_fit_packing"
    assert docs.where("piece = 0").count() == len(rows_by_outcome["kept"])


def test_empty_corpus_returns_empty_manifest(spark, tmp_path):
    table(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest_df = corpus_pipeline.run(spark, str(tmp_path))
    assert manifest_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert manifest_df.isEmpty()
