"""Incremental feature recomputation, limited to the bars affected by new or corrected bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank

from barflow.functions.columns import aliased_columns
from barflow.functions.times import month_number
from barflow.operators.features import (
    FEATURE_WINDOW_BOUNDS,
    FeatureConfig,
    with_features,
)
from barflow.operators.joins import join_lookup
from barflow.schemas import SERIES_KEY


def filter_near_changes(
    stored: DataFrame,
    changed: DataFrame,
    tie_breaker: str = "0L",
    max_series: int | None = None,
) -> DataFrame:
    """Return the stored bars from one window length before each series' first change to one after its last.

    All other bars are filtered out before the shuffle. `tie_breaker` is the id that orders bars with the same
    timestamp; rows that still tie count as one bar. `max_series` is an upper bound on the number of changed series.
    """
    change_ranges = changed.groupBy(*SERIES_KEY).agg(
        *aliased_columns(_first="min(bar_ts)", _last="max(bar_ts)")
    )
    ascending_key = f"struct(unix_micros(bar_ts) AS time, {tie_breaker} AS id)"
    descending_key = f"struct(~unix_micros(bar_ts) AS time, ~{tie_breaker} AS id)"
    # Each side of the range is one window partition, limited by rank; each bar inside the range is its own partition.
    joined = join_lookup(stored, change_ranges, SERIES_KEY, max_keys=max_series).select(
        *stored.columns,
        *aliased_columns(
            _is_before="bar_ts < _first",
            _within=f"if(bar_ts BETWEEN _first AND _last, {ascending_key}, NULL)",
            _distance=f"if(bar_ts < _first, {descending_key}, {ascending_key})",
        ),
    )
    distance_window = Window.partitionBy(*SERIES_KEY, "_is_before", "_within").orderBy(
        "_distance"
    )
    ranked = joined.withColumn("_rank", dense_rank().over(distance_window))
    return ranked.where(f"_rank <= {sum(FEATURE_WINDOW_BOUNDS)}").select(stored.columns)


def get_affected_months(monthly_counts: DataFrame, changed: DataFrame) -> list[int]:
    """Return the months that contain a bar within one window length of a changed bar.

    `monthly_counts` has a row for every series and `month` with bars, where `least_bars` is a lower bound on the bar
    count. The result is safe to collect because it has at most one entry per calendar month.
    """
    changed_months = changed.select(
        "series_id",
        *aliased_columns(
            month=month_number("bar_ts"), least_bars="0L", is_changed="true"
        ),
    )
    by_month = changed_months.unionByName(
        monthly_counts, allowMissingColumns=True
    ).groupBy("series_id", "month")
    window_spec = "PARTITION BY series_id ORDER BY month"
    running_counts = by_month.agg(
        *aliased_columns(n="max(least_bars)", is_changed="max(is_changed)")
    ).selectExpr("*", f"sum(n) OVER ({window_spec}) AS so_far")
    bars_since_change = (
        f"so_far - n - max(if(is_changed, so_far, NULL)) OVER ({window_spec})"
    )
    bars_until_change = (
        f"min(if(is_changed, so_far - n, NULL)) OVER ({window_spec} DESC) - so_far"
    )
    distances = running_counts.selectExpr(
        "month", f"least({bars_since_change}, {bars_until_change}) AS bars_between"
    )
    return (
        distances.where(f"bars_between < {sum(FEATURE_WINDOW_BOUNDS)}")
        .selectExpr("collect_set(month)")
        .first()[0]
    )


def union_with_change_flag(unchanged: DataFrame, changed: DataFrame) -> DataFrame:
    """Union the changed and unchanged bars, adding an `is_changed` flag."""
    flagged = unchanged.selectExpr(*changed.columns, "false AS is_changed")
    return changed.selectExpr("*", "true AS is_changed").union(flagged)


def recompute_affected_features(
    bars: DataFrame, config: FeatureConfig, order: Sequence[str]
) -> DataFrame:
    """Compute features for bars that changed, or whose window or target depends on a changed bar.

    `bars` must have the `is_changed` flag added by `union_with_change_flag`.
    """

    def build_affected_flag(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(
            -FEATURE_WINDOW_BOUNDS.before, FEATURE_WINDOW_BOUNDS.after
        )
        return {"sees_change": F.max("is_changed").over(frame)}

    return (
        with_features(bars, config, order=order, also=build_affected_flag)
        .where("sees_change")
        .drop("sees_change")
    )
