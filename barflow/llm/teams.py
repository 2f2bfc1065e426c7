"""Verify candidate links without enumerating all pairs within a large cluster of near-duplicates.

An operator assigns each item an `anchor` (a likely neighbour) and a `kind`. Items with the same anchor and kind form a
cluster (the `team` column). Items of kind `CLOSE_KIND` are known to link to their anchor and need not be compared with
each other. The operator then finds candidate cluster pairs, which are few even in dense regions. This module
hash-partitions clusters into blocks of bounded size (the `pack` column) and compares each block pair in a single task,
which emits only link counts and a spanning forest.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    struct,
)

from barflow.llm.components import connected_components, min_reachable_nodes
from barflow.llm.staging import materialise

CLOSE_KIND = 0
PACK_ITEMS = 1000
PACK_VALUES = 400_000

CompareFn = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def find_colliding_clusters(postings: DataFrame, condition: str) -> DataFrame:
    """Return cluster pairs (a, b) whose postings (key, team, ...) share a key and meet a SQL condition on a and b."""
    postings = materialise(postings)
    pair_filter = (
        f"(a.team < b.team OR a.team = b.team AND a.team.kind <> {CLOSE_KIND})"
    )
    join_condition = expr(f"a.key = b.key AND {pair_filter} AND {condition}")
    return (
        postings.alias("a")
        .join(postings.alias("b"), join_condition)
        .selectExpr("a.team AS a", "b.team AS b")
        .distinct()
    )


def link_clusters(
    assignments: DataFrame,
    payloads: DataFrame,
    cluster_pairs: DataFrame,
    compare: CompareFn,
) -> DataFrame:
    """Return `assignments` with `n_links` and `component_id`, the smallest id in each item's connected component.

    Each assignment has a unique `id`, its cluster key `team` (anchor, kind), the number of `copies` it represents and
    the number of `values` in its `payloads` row. `compare` takes two blocks of payload rows and returns their adjacency
    matrix. `n_links` includes copies and treats a `CLOSE_KIND` cluster as fully connected.
    """
    size_in_blocks = F.sum(greatest(col("values") / PACK_VALUES, lit(1 / PACK_ITEMS)))
    clusters = materialise(
        assignments.groupBy("team").agg(
            ceil(size_in_blocks).alias("packs"), F.sum("copies").alias("team_copies")
        )
    )
    members = assignments.join(clusters, "team")
    verified_edges = materialise(
        _compare_packs(members, payloads, _pack_pairs(cluster_pairs, clusters), compare)
    )

    anchor_edges = assignments.where(f"team.kind = {CLOSE_KIND}").selectExpr(
        "id", "team.anchor AS other"
    )
    components = connected_components(
        anchor_edges.union(verified_edges.select("id", "other"))
    )
    link_counts = verified_edges.groupBy("id").agg(F.sum("links").alias("links"))
    return materialise(
        members.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .withColumn(
            "n_links",
            expr(
                f"if(team.kind = {CLOSE_KIND}, team_copies, copies) - 1 + coalesce(links, 0)"
            ),
        )
        .select(
            *assignments.columns,
            "n_links",
            coalesce("component_id", "id").alias("component_id"),
        )
    )


def _pack_pairs(cluster_pairs: DataFrame, clusters: DataFrame) -> DataFrame:
    def explode_blocks(side: str) -> DataFrame:
        return clusters.selectExpr(
            f"team AS {side}", f"explode(sequence(0, packs - 1)) AS {side}_pack"
        )

    return materialise(
        cluster_pairs.join(explode_blocks("a"), "a")
        .join(explode_blocks("b"), "b")
        .where("a <> b OR a_pack <= b_pack")
    )


def _compare_packs(
    members: DataFrame, payloads: DataFrame, block_pairs: DataFrame, compare: CompareFn
) -> DataFrame:
    required_blocks = block_pairs.selectExpr(
        "stack(2, a, a_pack, b, b_pack) AS (team, pack)"
    )
    block_members = members.selectExpr(
        "id", "copies", "team", "pmod(xxhash64(id), packs) AS pack"
    )
    block_payloads = block_members.join(
        required_blocks, ["team", "pack"], "left_semi"
    ).join(payloads, "id")
    items = collect_list(struct("copies", *payloads.columns)).alias("items")
    blocks = materialise(block_payloads.groupBy("team", "pack").agg(items))
    payload_pairs = block_pairs.join(
        blocks.toDF("a", "a_pack", "left"), ["a", "a_pack"]
    )
    payload_pairs = payload_pairs.join(
        blocks.toDF("b", "b_pack", "right").hint("merge"), ["b", "b_pack"]
    )

    def verify_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*batch.columns, strict=True)
            yield pa.concat_batches(
                [
                    _links(a.values, b.values, same.as_py(), compare)
                    for a, b, same in rows
                ]
            )

    payload_pairs = payload_pairs.selectExpr(
        "left", "right", "a = b AND a_pack = b_pack AS same"
    )
    return payload_pairs.mapInArrow(verify_batches, "id long, other long, links long")


def _links(
    left: pa.StructArray, right: pa.StructArray, same: bool, compare: CompareFn
) -> pa.RecordBatch:
    """Compare two blocks and return each linked item's link count and the root of its local connected component."""
    adjacency = compare(
        pa.RecordBatch.from_struct_array(left), pa.RecordBatch.from_struct_array(right)
    )
    rows, columns = np.nonzero(np.triu(adjacency, 1) if same else adjacency)
    columns += len(left)
    ids, copies = (
        np.concatenate([left.field(name), right.field(name)])
        for name in ("id", "copies")
    )
    link_counts = np.bincount(rows, copies[columns], len(ids)) + np.bincount(
        columns, copies[rows], len(ids)
    )
    roots = min_reachable_nodes(rows, columns, len(ids))
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "id": ids[has_links],
            "other": ids[roots[has_links]],
            "links": link_counts[has_links].astype(np.int64),
        }
    )
