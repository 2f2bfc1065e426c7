"""Near-duplicate detection among embeddings.

Each distinct vector is encoded as a binary code (see `quantisation`) and indexed in one hash table per code substring
(multi-index hashing: Norouzi, Punjani and Fleet, 2012). Vectors that collide in a table, and whose signatures are
within the Hamming radius, are reranked by exact cosine similarity. Dense groups are handled as clusters (see `teams`).
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    expr,
    struct,
    when,
    xxhash64,
)

from barflow.llm.arrays import list_array, list_parts
from barflow.llm.quantisation import Quantiser, fit_quantiser, unit_rows
from barflow.llm.staging import materialise
from barflow.llm.teams import CLOSE_KIND, find_colliding_clusters, link_clusters

_LOOSE_KIND = 1
_IS_VALID_VECTOR = """coalesce(
    vec_id IS NOT NULL AND exists(vector, x -> x <> 0) AND forall(vector, x -> abs(x) < double('inf')), false
)"""


def embedding_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.99,
    sample_rows: int = 2000,
) -> DataFrame:
    """Return vec_id, `n_links`, `component_id` (the smallest reachable id) and `kept` for each (vec_id, embedding).

    Pairs with a cosine similarity below `threshold` are never linked. A pair at the threshold is found with
    probability `recall`, more similar pairs more often, and identical vectors always. The quantiser is fitted on at
    most `sample_rows` vectors; all vectors are indexed.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and vectors of different
    dimensions are never linked. Rows are deduplicated by vec_id, keeping the maximum vector. A row with a null id has
    no links and no component, and is kept.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the recall between 0 and 1"
        )
    deduplicated = materialise(_deduplicate_by_id(embeddings))
    valid_rows = deduplicated.where("usable")
    result = deduplicated.where("NOT usable").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )

    vectors = materialise(
        valid_rows.groupBy("vector").agg(
            F.min("vec_id").alias("id"), count("*").alias("copies")
        )
    )
    if n_vectors := vectors.count():
        quantiser = fit_quantiser(
            _sample(vectors, sample_rows), n_vectors, threshold, recall
        )
        assignments = _assign_clusters(
            vectors,
            materialise(_encode(vectors, quantiser)),
            quantiser.radius,
            threshold,
        )
        components = link_clusters(
            assignments.select("id", "team", "copies", "values"),
            vectors.select("id", "vector"),
            _candidate_cluster_pairs(assignments, quantiser.radius),
            partial(_rerank, threshold),
        )
        vector_components = vectors.select("id", "vector").join(components, "id")
        result = result.union(
            valid_rows.join(vector_components, "vector").select(result.columns)
        )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def measure_recall(
    embeddings: DataFrame,
    dedup_result: DataFrame,
    threshold: float = 0.95,
    every: int = 50,
    block_rows: int = 1000,
) -> float:
    """Return the link recall of `dedup_result` for ids divisible by `every`, or 1 if they have no true links.

    The ground truth comes from a brute-force comparison of these query vectors with all rows, `block_rows` per pass.
    """
    valid_rows = materialise(
        _deduplicate_by_id(embeddings).where("usable").select("vec_id", "vector")
    )
    is_query = col("vec_id") % every == 0
    true_links = 0
    for query_batch in batched(
        valid_rows.where(is_query).toLocalIterator(), block_rows
    ):
        count_neighbours = partial(
            _count_neighbours, pa.array([row.vector for row in query_batch]), threshold
        )
        true_links += valid_rows.mapInArrow(count_neighbours, "n long").agg(
            F.sum("n")
        ).first()[0] - len(query_batch)
    return (
        dedup_result.where(is_query).agg(F.sum("n_links")).first()[0] / true_links
        if true_links
        else 1.0
    )


def _deduplicate_by_id(embeddings: DataFrame) -> DataFrame:
    rows = embeddings.selectExpr("CAST(vec_id AS long)", "embedding AS vector")
    deduplicated = (
        rows.where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    return deduplicated.union(rows.where("vec_id IS NULL")).withColumn(
        "usable", expr(_IS_VALID_VECTOR)
    )


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert valid vectors of the same dimension to a matrix with L2-normalised rows."""
    return unit_rows(list_parts(vectors)[0].reshape(len(vectors), -1))


def _group_by_dimension(vectors: pa.Array) -> dict[int, np.ndarray]:
    """Group row indices by vector dimension."""
    dims = vectors.value_lengths().to_numpy()
    return {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims).tolist()}


def _sample(vectors: DataFrame, max_rows: int) -> np.ndarray:
    sample = (
        vectors.orderBy(xxhash64("id"))
        .limit(max_rows)
        .toArrow()["vector"]
        .combine_chunks()
    )
    return _to_unit_matrix(
        sample.take(max(_group_by_dimension(sample).values(), key=len))
    )


def _encode(vectors: DataFrame, quantiser: Quantiser) -> DataFrame:
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in _group_by_dimension(batch["vector"]).values():
                for chunk in np.array_split(indices, len(indices) // 1000 + 1):
                    keys, signatures = quantiser.keys_and_signatures(
                        _to_unit_matrix(batch["vector"].take(chunk))
                    )
                    key_lists = list_array(
                        keys.ravel(), np.arange(len(chunk) + 1) * quantiser.tables
                    )
                    code = pa.StructArray.from_arrays(
                        list(signatures.T), ["low", "high"]
                    )
                    yield pa.record_batch(
                        {"id": batch["id"].take(chunk), "keys": key_lists, "code": code}
                    )

    return vectors.mapInArrow(
        encode, "id long, keys array<long>, code struct<low: long, high: long>"
    )


def _hamming(first: str, second: str) -> str:
    return f"(bit_count({first}.low ^ {second}.low) + bit_count({first}.high ^ {second}.high))"


def _assign_clusters(
    vectors: DataFrame, codes: DataFrame, radius: int, threshold: float
) -> DataFrame:
    """Assign each vector an anchor: the leader of its largest bucket, among leaders within the Hamming radius.

    Vectors within half the threshold angle of an anchor are guaranteed to match each other and form its close cluster.
    """
    postings = codes.select("id", "code", explode("keys").alias("key"))
    leader = F.max(expr("struct(xxhash64(id) AS draw, id, code)")).alias("leader")
    buckets = materialise(
        postings.groupBy("key")
        .agg(count("*").alias("crowd"), leader)
        .where("crowd > 1")
    )
    candidates = postings.join(buckets, "key").where(
        f"{_hamming('code', 'leader.code')} <= {radius}"
    )
    anchors = candidates.groupBy("id").agg(
        F.max(struct("crowd", "leader"))["leader"].alias("leader")
    )
    members = vectors.join(codes, "id").join(anchors, "id", "left")
    members = members.selectExpr(
        "*",
        "coalesce(leader.id, id) AS anchor",
        "coalesce(leader.code, code) AS anchor_code",
    )

    min_cosine = math.cos(math.acos(threshold) / 2) + 1e-12
    is_close = (col("id") == col("anchor")) | (
        arrow_udf(_cosines, "double")("vector", "centre") >= min_cosine
    )
    cluster = struct(
        "anchor", when(is_close, CLOSE_KIND).otherwise(_LOOSE_KIND).alias("kind")
    )
    members = members.join(
        vectors.selectExpr("id AS anchor", "vector AS centre"), "anchor"
    ).withColumn("team", cluster)
    distance = f"{_hamming('code', 'anchor_code')} AS spread"
    return materialise(
        members.selectExpr(
            "id",
            "team",
            "copies",
            "size(vector) AS values",
            "keys",
            "anchor_code",
            distance,
        )
    )


def _candidate_cluster_pairs(assignments: DataFrame, radius: int) -> DataFrame:
    """Find cluster pairs whose members share a bucket and, by the triangle inequality, may be within `radius` bits."""
    postings = assignments.select(
        "team", "anchor_code", "spread", explode("keys").alias("key")
    )
    postings = postings.groupBy("key", "team", "anchor_code").agg(
        F.max("spread").alias("spread")
    )
    return find_colliding_clusters(
        postings,
        f"{_hamming('a.anchor_code', 'b.anchor_code')} <= {radius} + a.spread + b.spread",
    )


def _cosines(first: pa.Array, second: pa.Array) -> pa.Array:
    cosines = np.zeros(len(first))
    for indices in _group_by_dimension(first).values():
        cosines[indices] = np.sum(
            _to_unit_matrix(first.take(indices))
            * _to_unit_matrix(second.take(indices)),
            axis=1,
        )
    return pa.array(cosines)


def _rerank(
    threshold: float, left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    return (
        _to_unit_matrix(left["vector"]) @ _to_unit_matrix(right["vector"]).T
        >= threshold
    )


def _count_neighbours(
    queries: pa.Array, threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    matrices = {
        dim: _to_unit_matrix(queries.take(indices))
        for dim, indices in _group_by_dimension(queries).items()
    }
    for batch in batches:
        for dim, indices in _group_by_dimension(batch["vector"]).items():
            if dim in matrices:
                cosines = (
                    _to_unit_matrix(batch["vector"].take(indices)) @ matrices[dim].T
                )
                yield pa.record_batch(
                    {"n": [int(np.count_nonzero(cosines >= threshold))]}
                )
