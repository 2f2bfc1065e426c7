"""Distributed connected components for graphs that may not fit on one machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from barflow.llm.staging import materialise

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Given edges (id, other), return each non-root `id` with its component's root (smallest ID) as `component_id`.

    Each task first reduces its own edges to star graphs. Every iteration then links each node to its smallest parent,
    connects its other parents to that one, and applies path halving, so the number of iterations is logarithmic.
    """
    edges = edges.where("id <> other").select("id", "other")

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _reduce_to_stars(buffer)
                buffer = []
        if buffer:
            yield _reduce_to_stars(buffer)

    links = materialise(
        edges.repartition(edges.count() // edges_per_task + 1).mapInArrow(
            reduce_partition, "id long, parent long"
        )
    )
    while not _is_star_forest(links):
        min_parents = materialise(
            links.groupBy("id").agg(F.min("parent").alias("smallest"))
        )
        grandparents = min_parents.selectExpr("id AS parent", "smallest AS grandparent")
        new_edges = links.join(min_parents, "id").join(grandparents, "parent", "left")
        new_edges = new_edges.selectExpr(
            "if(parent = smallest, id, smallest) AS a",
            "coalesce(grandparent, parent) AS b",
        )
        links = materialise(
            new_edges.where("a <> b")
            .selectExpr("greatest(a, b) AS id", "least(a, b) AS parent")
            .distinct()
        )
    return links.withColumnRenamed("parent", "component_id")


def min_reachable_nodes(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node in `range(n_nodes)` over the undirected edges (src, dst)."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _reduce_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.array(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    ids, node_indices = np.unique(endpoints, return_inverse=True)
    parents = ids[min_reachable_nodes(*node_indices.reshape(2, -1), len(ids))]
    return pa.record_batch(
        {"id": ids[ids != parents], "parent": parents[ids != parents]}
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = links.selectExpr("stack(2, id, 1, parent, 0) AS (node, is_child)")
    node_stats = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.max("is_child").alias("is_child")
    )
    return not node_stats.where("is_child = 1 AND edges > 1").count()
