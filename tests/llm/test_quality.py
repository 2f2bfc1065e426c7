"""Tests for the rule cascade against reference counts, and for the weakly supervised classifier against true labels."""

import random
from collections import Counter

import numpy as np
import pyarrow.compute as pc
import pytest

from barflow.llm import queries
from barflow.llm.quality_classifier import LabelModel, fit_quality_classifier
from barflow.llm.quality_rules import (
    STANDARD_RULES,
    Rule,
    RuleProfile,
    apply_rules,
    order_rules,
    run_cascade,
)
from barflow.llm.sampling import sample_texts
from barflow.llm.text import whole_text
from tests.comparing import as_pandas, as_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_low_quality_text,
    generate_prose,
    table,
    split_words,
)


def plain_counts(text: str | None) -> list[int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def test_counts_and_verdicts_match_reference(spark, tmp_path):
    rng = random.Random(1)
    clean = [generate_prose(rng, rng.randrange(20, 200)) for _ in range(30)]
    fuzzed = [
        "".join(rng.choices(("a ", "b ", "\n", "é#\r\n", " "), (20, 9, 3, 1, 1), k=90))
        for _ in range(60)
    ]
    texts = [
        *clean,
        *(generate_low_quality_text(rng, variant) for variant in range(8)),
        *EDGE_CASE_TEXTS,
        *fuzzed,
        "a " * 8,
        "a " * 9,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    actual = as_pandas(queries.quality_rule_verdicts(spark, str(tmp_path)), "doc_id")
    for doc_id, counts in enumerate(map(plain_counts, texts)):
        base_failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        assert actual.loc[doc_id].tolist() == [
            *counts,
            base_failed,
            doc_id < len(clean),
        ]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    def make_profile(name: str, seconds: float, rejected: range) -> RuleProfile:
        return RuleProfile(Rule(name, len), seconds, np.isin(np.arange(100), rejected))

    profiles = [
        make_profile("idle", 0.1, range(0)),
        make_profile("costly", 50, range(90)),
        make_profile("redundant", 1, range(30)),
        make_profile("cheap", 1, range(40)),
        make_profile("other", 1, range(90, 100)),
    ]
    assert [rule.name for rule in order_rules(profiles)] == [
        "cheap",
        "other",
        "costly",
        "idle",
        "redundant",
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    blank_rule = Rule(
        "blank", lambda texts: pc.binary_length(texts.strings).to_numpy() == 0
    )
    # The int64 cast would fail the job if a blank text reached this rule.
    odd_rule = Rule(
        "odd", lambda texts: texts.strings.cast("int64").to_numpy() % 2 == 1
    )
    actual = run_cascade(
        documents(spark, [None, "1", "2", ""]).select("doc_id", whole_text()),
        [blank_rule, odd_rule],
    )
    assert sorted(as_tuples(actual)) == [
        (0, False, "blank"),
        (1, False, "odd"),
        (2, True, None),
        (3, False, "blank"),
    ]


def test_verdicts_are_independent_of_rule_order(spark):
    rng = random.Random(2)
    list_texts = [
        "\n".join(template.format(generate_prose(rng, 6)) for _ in range(9))
        for template in ("- {}", "{}..")
    ]
    docs = documents(
        spark,
        [
            generate_prose(rng, 50),
            *list_texts,
            *(generate_low_quality_text(rng, variant) for variant in range(4)),
        ],
    )
    for actual in (apply_rules(docs), run_cascade(docs, STANDARD_RULES[::-1])):
        assert as_tuples(actual.where("kept").select("doc_id")) == [(0,)]
    assert apply_rules(table(spark, [(None, "a"), (1, None), (1, None)])).count() == 3
    assert apply_rules(documents(spark, [])).isEmpty()


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, labels, -labels) * (
        rng.random((50_000, 5)) < 0.7
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert [*model.accuracy_on_good, *model.accuracy_on_bad] == pytest.approx(
        [*accuracies] * 2, abs=0.03
    )
    is_good = labels[:, 0] > 0
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.sum(axis=1) >= 0) == is_good) + 0.02
    )


def test_classifier_separates_clean_and_low_quality_held_out_texts(spark):
    rng = random.Random(4)

    def generate_corpus() -> list[str]:
        return [
            *(generate_prose(rng, rng.randrange(1, 150)) for _ in range(200)),
            *(generate_low_quality_text(rng, n) for n in range(40)),
        ]

    classifier = fit_quality_classifier(
        documents(spark, [*generate_corpus(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])
    )
    held_out_df = documents(spark, [*generate_corpus(), *EDGE_CASE_TEXTS])
    scores = as_pandas(
        held_out_df.select("doc_id", classifier.score().alias("score")), "doc_id"
    )["score"]
    assert (scores[:200] > 0.5).all() and (scores[200:240] < 0.5).all()
    assert scores[240:243].tolist() == [0, 0, 0]
    assert scores.between(0, 1).all()


@pytest.mark.parametrize("n_docs", [0, 100])
def test_classifier_keeps_all_documents_in_clean_corpus(spark, n_docs):
    rng = random.Random(5)
    docs = documents(
        spark, [generate_prose(rng, rng.randrange(1, 100)) for _ in range(100)]
    )
    assert (
        docs.where(
            fit_quality_classifier(docs.where(f"doc_id < {n_docs}")).score() >= 0.5
        ).count()
        == 100
    )


def test_sampling_respects_limits_and_includes_rare_strata(spark):
    rows = [
        *((f"text {n:04d}", "common") for n in range(2_000)),
        *[("hot copy!", "rare")] * 500,
        ("x" * 999, "rare"),
    ]
    docs = table(spark, rows, "text string, lang string")
    assert sample_texts(docs, 30, 10**6).count() == 30
    assert Counter(
        row.lang for row in sample_texts(docs, 30, 90, per="lang").collect()
    ) == {"common": 9, "rare": 1}
