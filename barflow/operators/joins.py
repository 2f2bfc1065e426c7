"""Skew-resistant joins for data in which one series accounts for a large share of the rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64

from barflow.operators.ordered import OrderedRows, running_last
from barflow.operators.slices import get_rows_per_slice

BROADCAST_ROWS_SETTING = "spark.barflow.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 500_000


def can_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """Return whether a narrow table is small enough to broadcast. Runs a count unless `max_rows` bounds its size."""
    limit = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return (df.count() if max_rows is None else max_rows) <= limit


def filter_by_keys(rows: DataFrame, wanted: DataFrame, max_keys: int) -> DataFrame:
    """Semi-join `rows` on all columns of `wanted`, which has at most `max_keys` distinct rows.

    A small key set is broadcast to avoid shuffling `rows`. `rows` should not contain hot keys.
    """
    keys = wanted.distinct()
    return rows.join(
        broadcast(keys) if can_broadcast(keys, max_keys) else keys,
        wanted.columns,
        "left_semi",
    )


def narrowed_for_join(rows: DataFrame, wanted: DataFrame, max_keys: int) -> DataFrame:
    """Pre-filter with `filter_by_keys` if `wanted` can be broadcast; otherwise return all rows.

    This avoids shuffling a large table for a small outer or anti join.
    """
    return (
        filter_by_keys(rows, wanted, max_keys)
        if can_broadcast(wanted, max_keys)
        else rows
    )


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left"] = "inner",
    max_keys: int | None = None,
) -> DataFrame:
    """Join `rows` to a narrow lookup table with one row per join key.

    The lookup table is broadcast if `can_broadcast` allows it. Otherwise each hot key is salted into slice-sized
    buckets, and only the lookup rows for hot keys are replicated.
    """
    keys = list(keys)
    if can_broadcast(lookup_df, max_keys):
        return rows.join(broadcast(lookup_df), keys, how)

    # There cannot be more hot keys than slices, which bounds the size of this broadcast.
    bucket_size = get_rows_per_slice(rows.sparkSession, rows.count())
    hot_keys = rows.groupBy(*keys).count().where(f"count > {bucket_size}")
    bucket_counts = broadcast(
        hot_keys.selectExpr(*keys, f"ceil(count / {bucket_size}) AS _pieces")
    )
    salt = pmod(xxhash64(*rows.columns), expr("coalesce(_pieces, 1)"))
    salted_df = (
        rows.join(bucket_counts, keys, "left").withColumn("_salt", salt).drop("_pieces")
    )
    replicated_df = lookup_df.join(bucket_counts, keys, "left").selectExpr(
        "* EXCEPT (_pieces)", "explode(sequence(0, coalesce(_pieces, 1) - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_nearest(
    probes: DataFrame,
    probe_order: tuple[str, str],
    targets: DataFrame,
    target_order: tuple[str, str],
    *,
    keys: Sequence[str] = (),
    values: Sequence[str],
    side: Literal["before", "after"],
    probes_spread_like: DataFrame | None = None,
) -> DataFrame:
    """As-of join each probe to the closest target strictly before or after it, adding `values` as a `nearest` struct.

    `probe_order` and `target_order` each name a timestamp column and a unique ID column. Timestamp ties resolve to
    the highest ID for "before" and the lowest for "after". `nearest` is null if no target matches.

    Probes and targets are unioned and the target values are forward-filled. This takes a single sort regardless of
    the distance between matches, with no pairwise join. For `probes_spread_like`, see `OrderedRows.of`.
    """
    reverse_op = "~" if side == "after" else ""

    def add_sort_keys(
        rows: DataFrame, order: tuple[str, str], is_target: bool, *columns: str
    ) -> DataFrame:
        ts_col, id_col = order
        return rows.selectExpr(
            *columns,
            f"{reverse_op}unix_micros({ts_col}) AS _at",
            f"{is_target} AS _is_target",
            f"{reverse_op}{id_col} AS _id",
        )

    valid_targets = targets.dropna(subset=[*keys, target_order[0]])
    candidates = add_sort_keys(
        valid_targets,
        target_order,
        True,
        *keys,
        f"struct({', '.join(values)}) AS _offer",
    )

    def union_with_candidates(rows: DataFrame) -> DataFrame:
        return add_sort_keys(rows, probe_order, False, "*").unionByName(
            candidates, allowMissingColumns=True
        )

    distribution_df = (
        None
        if probes_spread_like is None
        else union_with_candidates(probes_spread_like)
    )
    ordered = OrderedRows.of(
        union_with_candidates(probes),
        keys,
        ("_at", "_is_target", "_id"),
        spread_like=distribution_df,
    )
    matched_df = ordered.running(nearest=running_last("_offer")).to_frame()
    return matched_df.where(~col("_is_target")).select(*probes.columns, "nearest")
