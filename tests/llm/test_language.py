"""Tests for language identification and language-model scoring: inference, gradients and held-out performance."""

import itertools
import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barflow.llm import corpus_counts, gru
from barflow.llm.arrays import offsets_of
from barflow.llm.crf import forward_backward
from barflow.llm.gru import END, Gru
from barflow.llm.language_id import fit_language_identifier
from barflow.llm.language_model import score_documents
from tests.comparing import as_pandas, as_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_prose,
    table,
    split_words,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    offsets = offsets_of(np.array([2, 0, 5, 1, 5, 3]))
    scores = rng.normal(size=(offsets[-1], 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros_like(scores)
    pair_counts = np.zeros((3, 3))
    for positions in itertools.starmap(np.arange, itertools.pairwise(offsets)):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))), int)
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, prob in zip(paths, weights / weights.sum()):
            marginals[positions, path] += prob
            np.add.at(pair_counts, (path[:-1], path[1:]), prob)
    assert forward_backward(scores, offsets, transitions) == (
        pytest.approx(marginals),
        pytest.approx(pair_counts),
    )


def test_identifies_language_and_code_switching_in_unseen_texts(spark):
    rng = random.Random(2)
    labelled = [
        (generate_prose(rng, 60, lang), lang) for lang in ["aa"] * 60 + ["bb", "cc"] * 8
    ]
    identifier = fit_language_identifier(
        table(
            spark,
            [*labelled, ("1 2", "dd"), (None, "aa"), ("x", None)],
            LABELLED_TEXT_SCHEMA,
        )
    )
    assert identifier.languages == tuple(SYLLABLES)
    assert (np.diag(identifier.transitions) == identifier.transitions.max(axis=1)).all()

    spans = [
        {"lang": "aa", "words": 30},
        {"lang": "bb", "words": 6},
        {"lang": "cc", "words": 4},
    ]
    mixed_text = " 42 ".join(
        generate_prose(rng, span["words"], span["lang"]) for span in spans
    )
    languages = list(SYLLABLES) * 10
    texts = [
        mixed_text,
        *(generate_prose(rng, 5, lang) for lang in languages),
        *EDGE_CASE_TEXTS,
    ]
    predictions_df = documents(spark, texts).select(
        "doc_id", identifier.predict().alias("found")
    )
    actual = as_pandas(predictions_df.select("doc_id", "found.*"), "doc_id")
    assert actual["spans"][0].tolist() == spans
    assert actual["score"][0] == pytest.approx(0.75, abs=0.02)
    assert actual["lang"][:31].tolist() == ["aa", *languages]
    assert (actual["lang"] == "und").tolist() == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert actual["score"].between(0, 1).all()


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], ("und", 0)), ([("ka ki", "aa")] * 2, ("aa", 1))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(
    spark, labelled, expected
):
    prediction = (
        fit_language_identifier(table(spark, labelled, LABELLED_TEXT_SCHEMA))
        .predict()
        .alias("found")
    )
    predictions_df = documents(spark, ["any words"]).select(prediction)
    assert as_tuples(predictions_df.select("found.lang", "found.score")) == [expected]


@pytest.fixture
def network() -> Gru:
    """Build a GRU with a 12-token vocabulary and random float64 weights."""
    rng = np.random.default_rng(3)
    untrained = Gru.untrained(rng.dirichlet(np.ones(12)).reshape(3, 4), hidden=6)
    return replace(
        untrained,
        weights=untrained.weights + rng.normal(0, 0.5, len(untrained.weights)),
    )


def test_backpropagation_matches_finite_differences(network):
    token_ids = np.array([3, 7, 7, 11, END, 5, 2, 9, 4, END])
    (gradient,) = network.gradients(token_ids, lane_length=100)

    def loss(delta: np.ndarray) -> float:
        perturbed = replace(network, weights=network.weights + delta)
        return -perturbed.log_probabilities(
            token_ids, np.array([0, 5, 10])
        ).sum() / len(token_ids)

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6 for delta in 1e-6 * np.eye(len(gradient))
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)
    (gradient_f32,) = replace(
        network, weights=network.weights.astype(np.float32)
    ).gradients(token_ids, lane_length=100)
    assert np.linalg.norm(gradient_f32 - gradient) < 0.03 * np.linalg.norm(gradient)


def test_probabilities_sum_to_one(network):
    seqs = map(np.array, itertools.product(range(12), repeat=2))
    assert sum(
        math.exp(network.log_probabilities(seq, np.array([0, 2]))[0]) for seq in seqs
    ) == pytest.approx(1)


def test_scores_are_independent_of_window_size_and_batching(network, monkeypatch):
    rng = np.random.default_rng(4)
    texts = [
        np.append(rng.integers(1, 12, size), END)
        for size in (0, 1_500, 31, 700, 0, 32, 900)
    ]
    batched = network.log_probabilities(
        np.concatenate(texts), offsets_of(np.array(list(map(len, texts))))
    )
    monkeypatch.setattr(gru, "WINDOW", 1_600)
    assert batched == pytest.approx(
        [network.log_probabilities(text, np.array([0, len(text)]))[0] for text in texts]
    )


def test_counts_are_exact_and_gru_outperforms_unigram_baseline_on_held_out_texts(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 50_000)
    rng = random.Random(5)
    phrase = "north east south west "
    texts = [
        f"{generate_prose(rng, 60, lang)} {phrase * 3}"
        for lang in list(SYLLABLES) * 100
    ] + list(EDGE_CASE_TEXTS)
    texts += [phrase * 3, " ".join(reversed(phrase.split() * 3))]
    held_out = [i % 5 == 1 or i >= len(texts) - 2 for i in range(len(texts))]
    docs = table(
        spark,
        zip(range(len(texts)), texts, held_out),
        "doc_id long, text string, is_test boolean",
    )
    scored = as_pandas(score_documents(docs, col("is_test")), "doc_id")

    tokenised = [[*split_words(text, lower=True), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_test in zip(tokenised, held_out)
        if not is_test
        for token in tokens
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, tokens in enumerate(tokenised):
        base_score = pytest.approx(
            sum(math.log10((counts[token] + 0.5) / total) for token in tokens),
            rel=1e-12,
        )
        expected = [
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
        ]
        assert scored.loc[doc_id].tolist()[:-1] == expected
    held_out_scores = scored[:300].query("held_out")
    assert (held_out_scores["score"] > held_out_scores["base_score"]).all()
    forward_score, reversed_score = scored["score"][-2:]
    assert reversed_score + 5 < forward_score < 0


def test_scoring_without_training_rows(spark):
    scored_df = score_documents(
        table(spark, [(1, "a b"), (1, "a b"), (None, None)]), lit(True)
    )
    assert Counter(as_tuples(scored_df.drop("score"))) == {
        (1, True, 3, 0, 0, 0): 2,
        (None, True, 1, 0, 0, 0): 1,
    }
    assert all(-1 < row.score < 0 for row in scored_df.collect())
    assert score_documents(documents(spark, [])).isEmpty()
