"""Deduplication and price revision history for bars with multiple versions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from barflow.functions.columns import aliased_columns, with_costly
from barflow.functions.numbers import finite_columns
from barflow.functions.vendor_text import parse_date, parse_price
from barflow.operators.latest import last_per_key
from barflow.operators.ordered import OrderedRows, running_last, running_sum
from barflow.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS, DELIVERY_ORDER, LOAD_ORDER

_DAILY_BAR_KEY = ("series_id", "bar_date")


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Keep the entire most recently loaded row per series and time, replacing NaN and infinities with null.

    `n_versions` counts the versions, and `price_changed` flags whether their prices differ.
    """
    version_stats = aliased_columns(
        n_versions="count(*)", price_changed="coalesce(min(price) < max(price), false)"
    )
    return last_per_key(
        bars.withColumns(finite_columns(BAR_NUMERIC_COLUMNS)),
        BAR_KEY,
        LOAD_ORDER,
        *version_stats,
    )


def with_stable_ids(bars: DataFrame) -> DataFrame:
    """Derive `bar_id` from series and time, for an archive whose sources use different id schemes."""
    return bars.withColumn("bar_id", xxhash64(*BAR_KEY))


def deduplicate_vendor_rows(cleaned_rows: DataFrame) -> DataFrame:
    """Keep the most recently delivered cleaned vendor row per series and date."""
    return last_per_key(cleaned_rows, _DAILY_BAR_KEY, DELIVERY_ORDER)


def build_price_revisions(vendor_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of daily closing prices, each valid from its delivery until the next change."""
    quotes = (
        with_costly(
            vendor_rows,
            bar_date=parse_date("date_text"),
            price=parse_price("price_text"),
        )
        .dropna(subset=["bar_date", "price"])
        .select(*_DAILY_BAR_KEY, "delivered_at", "row_id", "price")
    )
    deliveries = quotes.groupBy(*_DAILY_BAR_KEY, "delivered_at").agg(
        *aliased_columns(price="max_by(price, row_id)")
    )
    delivery_keys = vendor_rows.select(
        "series_id", "delivered_at", parse_date("date_text").alias("bar_date")
    )
    versioned = (
        OrderedRows.of(
            deliveries, _DAILY_BAR_KEY, ("delivered_at",), spread_like=delivery_keys
        )
        .running(previous_price=running_last("price", with_current_row=False))
        .with_columns(starts_version=expr("int(price IS DISTINCT FROM previous_price)"))
        .running(version_no=running_sum("starts_version"))
        .to_frame()
    )
    # A delivery that starts a version also closes the previous one, so it is exploded into both groups.
    version_offsets = "if(starts_version = 1 AND version_no > 1, array(0, 1), array(0))"
    return (
        versioned.selectExpr("*", f"explode({version_offsets}) AS ends")
        .groupBy(*_DAILY_BAR_KEY, *aliased_columns(version_no="int(version_no - ends)"))
        .agg(
            *aliased_columns(
                price="max(price) FILTER (WHERE ends = 0)",
                valid_from="min(delivered_at)",
                valid_to="max(delivered_at) FILTER (WHERE ends = 1)",
                n_deliveries="count_if(ends = 0)",
            )
        )
    )
