"""Data quality and completeness reports for the bar archive."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    broadcast,
    col,
    datediff,
    desc,
    expr,
    lag,
    lead,
    row_number,
    struct,
)

from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import finite_or_null, finite_columns
from barflow.functions.times import utc_date, utc_midnight, format_utc_timestamp
from barflow.operators.latest import last_per_key
from barflow.operators.ordered import OrderedRows
from barflow.operators.slices import WindowBounds
from barflow.operators.splits import SPLIT_DATE
from barflow.schemas import BAR_NUMERIC_COLUMNS, BAR_ORDER, SERIES_KEY

# Percent changes are quoted to two decimals, so allow slightly more than the maximum rounding error of 0.005.
CHANGE_TOLERANCE = 0.006

_IS_INCOMPLETE = " OR ".join(f"{name} IS NULL" for name in BAR_NUMERIC_COLUMNS)

ROW_CHECKS = {
    "missing_value": _IS_INCOMPLETE,
    "price_not_positive": "price <= 0",
    "negative_volume": "volume < 0",
    "outside_range": "least(price, open_price) < low_price OR greatest(price, open_price, low_price) > high_price",
}
PREVIOUS_ROW_CHECKS = {
    "repeated_time": "previous_ts = bar_ts",
    "change_mismatch": "previous_ts < bar_ts AND previous_price > 0"
    f" AND abs(change_pct - 100 * (try_divide(price, previous_price) - 1)) > {CHANGE_TOLERANCE}",
}


def validate_bars(bars: DataFrame) -> DataFrame:
    """Return one row per bar and failed check. Comparisons with null do not count as failures.

    Row-level checks run before the shuffle, so columns that only they use do not need to be shuffled.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_ts": lag("bar_ts").over(window),
            "previous_price": lag("price").over(window),
        }

    checked = bars.withColumns(finite_columns(BAR_NUMERIC_COLUMNS)).select(
        "*", *aliased_columns(**ROW_CHECKS)
    )
    failed_checks_sql = ", ".join(
        f"if({check}, '{check}', NULL)" for check in ROW_CHECKS | PREVIOUS_ROW_CHECKS
    )
    return (
        OrderedRows.rolling(
            checked, SERIES_KEY, BAR_ORDER, WindowBounds(before=1), build_lag_columns
        )
        .to_frame()
        .select("*", *aliased_columns(**PREVIOUS_ROW_CHECKS))
        .selectExpr(
            "bar_id",
            f"explode(array({failed_checks_sql})) AS fault",
            "series_id",
            "bar_ts",
        )
        .where("fault IS NOT NULL")
    )


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of consecutive missing trading days per series. A trading day is a date with a bar in any series.

    Bars are first deduplicated to one row per series and date, so the number of trading days bounds the size of
    every window partition and of the broadcast calendar.
    """
    series_days = bars.select("series_id", utc_date("bar_ts").alias("day")).distinct()
    day_window = Window.orderBy("day")
    adjacent_days = aliased_columns(
        day_before=lag("day").over(day_window), day_after=lead("day").over(day_window)
    )
    calendar = (
        series_days.select("day")
        .distinct()
        .select("day", row_number().over(day_window).alias("day_no"), *adjacent_days)
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("day")
    gaps = series_days.join(broadcast(calendar), "day").select(
        "series_id",
        *aliased_columns(
            gap_start=lag("day_after").over(series_window),
            gap_end="day_before",
            n_days=expr("bigint(day_no - 1)") - lag("day_no").over(series_window),
        ),
    )
    return gaps.where("n_days > 0")


def compute_coverage(
    bars: DataFrame, instruments: DataFrame, split_date: dt.date = SPLIT_DATE
) -> DataFrame:
    """Compute each series' time range and training and simulation bar counts, including series with no bars."""
    count_exprs = {
        "n_bars": "count(*)",
        "n_times": "count(DISTINCT bar_ts)",
        "n_incomplete": f"count_if({_IS_INCOMPLETE})",
        "n_training": "count_if(is_training)",
        "n_simulation": "count_if(NOT is_training)",
    }
    per_series = (
        bars.withColumns(
            {
                **finite_columns(BAR_NUMERIC_COLUMNS),
                "is_training": col("bar_ts") < utc_midnight(split_date),
            }
        )
        .groupBy(*SERIES_KEY)
        .agg(
            *aliased_columns(
                **count_exprs, first_ts="min(bar_ts)", last_ts="max(bar_ts)"
            )
        )
    )
    coverage = per_series.join(instruments, "series_id", "full").fillna(
        0, list(count_exprs)
    )
    return coverage.selectExpr(
        "series_id",
        "symbol",
        "n_bars",
        "n_times",
        "n_incomplete",
        "first_ts",
        "last_ts",
        "n_training",
        "n_simulation",
        "n_training > 0 AND n_simulation > 0 AS can_split",
    )


def get_latest_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return the latest bar per series and the number of days it lags the latest bar overall."""
    latest_overall = (
        bars.orderBy(*map(desc, BAR_ORDER)).limit(1).select(struct(*BAR_ORDER)).scalar()
    )
    latest_per_series = last_per_key(
        bars.select("series_id", *BAR_ORDER, "price"), SERIES_KEY, BAR_ORDER
    )
    enriched = latest_per_series.join(instruments, "series_id", "left").withColumn(
        "newest", latest_overall
    )
    return enriched.select(
        "series_id",
        "symbol",
        "bar_id",
        *aliased_columns(
            bar_time=format_utc_timestamp("bar_ts"),
            price=finite_or_null("price"),
            days_behind=datediff(utc_date("newest.bar_ts"), utc_date("bar_ts")),
            newest_overall="bar_id = newest.bar_id",
        ),
    )
