"""Test the toxicity factorization machine on held-out texts. Insults and group names are synthetic nonsense words."""

import random

import pytest
from pyspark.sql.functions import expr

from barflow.llm import queries
from barflow.llm.toxicity import fit_toxicity_model
from barflow.sources.tables import create_summary_df
from tests.comparing import as_pandas, as_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, table

LABELS_SCHEMA = "doc_id long, toxic int"


def test_learns_pairwise_interactions_that_linear_model_cannot(spark):
    """Each word is toxic with one group name and benign with the other, so the labels are not linearly separable."""
    rng = random.Random(1)
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(1_500)]
    texts = [
        f"{('Blorg', 'zwick')[a]}, {generate_prose(rng, 8)} {('quelves', 'drombs')[b]}!"
        for a, b in pairs
    ]
    is_toxic = [a == b for a, b in pairs]
    docs = documents(spark, texts)
    labels = create_summary_df(
        spark, enumerate(map(int, is_toxic[:1_200])), LABELS_SCHEMA
    )

    def compute_holdout_accuracy(factors: int) -> float:
        score = fit_toxicity_model(docs, labels, factors=factors).score()
        return (
            (as_pandas(docs.select("doc_id", score.alias("p")), "doc_id")["p"] >= 0.7)
            == is_toxic
        )[1_200:].mean()

    assert compute_holdout_accuracy(factors=4) > 0.95
    assert compute_holdout_accuracy(factors=0) < 0.8


def test_detects_insults_at_end_of_long_text_without_label_leakage(spark, tmp_path):
    rng = random.Random(2)

    def generate_text(doc_id: int) -> str:
        insults = [
            rng.choice(("blorg", "zwick")) + generate_prose(rng, 1).lower()
            for _ in range(2 * (doc_id % 5 == 0))
        ]
        return " ".join(
            [
                generate_prose(rng, 5_000 if doc_id < 20 else rng.randrange(200)),
                *insults,
            ]
        )

    docs = documents(spark, map(generate_text, range(600)))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    label_flipped_in_holdout = (expr("doc_id % 5 = 0") != queries.in_fold(3, 1)).cast(
        "int"
    )
    docs.select("doc_id", label_flipped_in_holdout.alias("toxic")).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    scored = as_pandas(queries.toxicity_scores(spark, str(tmp_path)), "doc_id")
    assert 150 < scored["held_out"].sum() < 250
    assert scored["predicted"].tolist() == [
        int(doc_id % 5 == 0) for doc_id in range(600)
    ]


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(3, 1), (3, 0), (3, None), (None, 0), (0, 0), (99, 0)], 2 / 3)],
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = table(spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "two")])
    model = fit_toxicity_model(docs, create_summary_df(spark, labels, LABELS_SCHEMA))
    assert as_tuples(docs.select(model.score())) == [(pytest.approx(score),)] * (
        len(EDGE_CASE_TEXTS) + 2
    )
    assert documents(spark, []).select(model.score()).isEmpty()
