"""Tests comparing the Jaccard join, embedding deduplication and connected components with brute-force results."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm import corpus_counts, teams
from barflow.llm.components import connected_components
from barflow.llm.embedding_dedup import embedding_near_duplicates, measure_recall
from barflow.llm.jaccard_join import drop_near_duplicates, jaccard_join
from barflow.llm.quantisation import fit_quantiser, learn_rotation, unit_rows
from barflow.sources.tables import create_summary_df
from tests.comparing import as_pandas, as_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_prose,
    table,
    split_words,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.fixture
def small_tasks(monkeypatch, at_scale) -> None:
    """Lower the size limits so that small tables are split into many blocks and batches."""
    monkeypatch.setattr(corpus_counts, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(teams, "PACK_ITEMS", 12)


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate exact duplicates, edit chains that cross the similarity threshold, and texts sharing a long prefix."""
    rng = random.Random(1)
    texts = [
        generate_prose(rng, size) for size in (3, 6, 12, 22, 40, 60, 60, 100, 200) * 2
    ]
    for _ in range(220):
        words = rng.choice(texts).split()
        position = rng.choice((len(words), rng.randrange(len(words) + 1)))
        words[position : position + rng.randrange(2)] = generate_prose(
            rng, rng.randrange(3)
        ).split()
        texts.append(" ".join(words))
    shared_prefix = generate_prose(rng, 50)
    texts += [
        f"{shared_prefix} {generate_prose(rng, rng.randrange(12))}" for _ in range(80)
    ]
    texts += [texts[5].upper()] * 60 + [*EDGE_CASE_TEXTS] * 2
    rng.shuffle(texts)
    return texts


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(3, 90, True), (5, 80, False), (1, 60, True)]
)
def test_jaccard_join_matches_brute_force(spark, width, percent, count_links):
    texts = generate_near_duplicate_texts()
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_words(text, lower=True) for text in texts)
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and b and 100 * len(a & b) >= percent * len(a | b)
    ]

    actual = as_pandas(
        jaccard_join(
            documents(spark, texts), width, percent / 100, count_links=count_links
        ),
        "doc_id",
    )
    assert actual["n_shingles"].tolist() == list(map(len, shingle_sets))
    assert actual["component_id"].to_dict() == find_connected_components(
        range(len(texts)), edges
    )
    if count_links:
        assert Counter(actual["n_links"].to_dict()) == Counter(np.ravel(edges).tolist())


def test_handles_duplicate_and_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (None, "a b"),
        (None, "a b"),
        (3, None),
        (4, None),
    ]
    docs = table(spark, [*rows, (5, "x"), (5, "x" * 50_000)])
    expected = [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
        (None, 1, None, 0),
        (None, 1, None, 0),
        (3, 0, 3, 0),
        (4, 0, 4, 0),
    ]
    assert Counter(as_tuples(jaccard_join(docs))) == Counter([*expected, (5, 1, 5, 0)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        1: 1,
        None: 2,
        3: 1,
        4: 1,
        5: 1,
    }


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_key_is_distributed_across_blocks(spark, hot_id):
    docs = table(
        spark, [(hot_id if i % 3 == 0 else i, "x" * 200) for i in range(3_000)]
    )

    def count_rows(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.ones(1, np.uint64), np.array([len(block)])

    def summarise_block(block: pa.Table, totals: np.ndarray) -> pa.Table:
        return pa.table({"rows": [len(block)], "total": totals.astype(np.int64)})

    blocks_df = corpus_counts.with_corpus_counts(
        docs, count_rows, summarise_block, "rows long, total long", exact=True
    )
    sizes, totals = zip(*as_tuples(blocks_df), strict=True)
    assert {sum(sizes), *totals} == {3_000}
    assert 200 * max(sizes) < 2 * corpus_counts.BLOCK_BYTES


@pytest.mark.usefixtures("small_tasks")
def test_deduplication_handles_skewed_and_null_ids(spark):
    rng = random.Random(5)
    texts = [generate_prose(rng, 40) for _ in range(200)]
    rows = [
        *enumerate(texts),
        *[(500, texts[0]), (500, texts[1])] * 100,
        *[(None, texts[2])] * 200,
        (3, texts[3]),
    ]
    deduplicated_df = drop_near_duplicates(table(spark, rows)).select("doc_id", "text")
    assert Counter(as_tuples(deduplicated_df)) == Counter(
        [*enumerate(texts), *[(None, texts[2])] * 200]
    )


def test_connected_components_converges_over_multiple_iterations(spark):
    rng = random.Random(2)
    ids = rng.sample(range(-500, 500), 200)
    edges = [*zip(ids[:50], ids[1:51]), *((ids[60], leaf) for leaf in ids[60:130])]
    edges += [tuple(rng.choices(ids[130:], k=2)) for _ in range(40)]
    actual = connected_components(
        create_summary_df(spark, edges, "id long, other long"), edges_per_task=50
    )
    assert dict(as_tuples(actual)) == {
        node: root
        for node, root in find_connected_components(ids, edges).items()
        if root < node
    }


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return random vectors with the given cosine similarities to the input unit vectors."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit_rows(
        noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


@pytest.mark.usefixtures("small_tasks")
def test_embedding_deduplication_has_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(3)
    originals = unit_rows(rng.normal(size=(400, 48)) + 0.3)
    near_threshold = rotate_vectors(originals, rng.uniform(0.94, 0.96, 400), rng)
    dense_cluster = rotate_vectors(originals[[0] * 90], rng.uniform(0.96, 1, 90), rng)
    vectors = rng.permutation(
        np.vstack([originals, 7 * near_threshold, dense_cluster, originals[[1] * 40]])
    )
    adjacency = unit_rows(vectors) @ unit_rows(vectors).T >= 0.95
    true_degrees = adjacency.sum(axis=1) - 1
    true_components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency)
    )

    embeddings_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = embedding_near_duplicates(embeddings_df)
    actual = as_pandas(result_df, "vec_id")
    assert (actual["n_links"] <= true_degrees).all()
    assert actual["n_links"][true_degrees == 1].mean() >= 0.95
    assert actual["n_links"].sum() >= 0.98 * true_degrees.sum()
    assert all(
        true_components[node] == true_components[root]
        for node, root in actual["component_id"].items()
    )
    assert actual["kept"].equals(actual["component_id"] == actual.index)
    recall = actual["n_links"][::5].sum() / true_degrees[::5].sum()
    assert measure_recall(
        embeddings_df, result_df, every=5, block_rows=100
    ) == pytest.approx(recall)


def test_invalid_vectors_have_no_matches(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    valid = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1.0, 2.0, 0.0]),
        (23, [2.0, 4.0, 0.0]),
    ]
    actual = embedding_near_duplicates(
        table(spark, [*enumerate(invalid), *valid, (None, [1.0, 2.0])], VECTORS_SCHEMA)
    )
    expected_unmatched = {
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid)), None)
    }
    expected_matched = {
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 1, 22, True),
        (23, 1, 22, False),
    }
    assert Counter(as_tuples(actual)) == Counter(expected_unmatched | expected_matched)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
    assert embedding_near_duplicates(table(spark, [], VECTORS_SCHEMA)).isEmpty()


def test_learned_rotation_outperforms_random_rotation_and_balances_bits():
    rng = np.random.default_rng(4)
    data = rng.normal(size=(1_000, 16)) * np.geomspace(5, 0.2, 16)
    rotation = learn_rotation(data, rng)
    random_rotation = np.linalg.qr(rng.normal(size=(16, 16)))[0]
    assert rotation @ rotation.T == pytest.approx(np.eye(16))
    assert np.abs(data @ rotation).sum() > np.abs(data @ random_rotation).sum()

    uncentred = unit_rows(rng.normal(size=(1_000, 32)) + 0.5)
    assert (
        np.abs(
            fit_quantiser(uncentred, 1_000, 0.95, 0.98).bits(uncentred).mean(axis=0)
            - 0.5
        ).max()
        < 0.15
    )
