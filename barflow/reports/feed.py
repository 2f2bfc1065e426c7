"""Schema audit of the recorded feed and price reconciliation against the archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from barflow.functions.columns import aliased_columns, with_costly
from barflow.functions.numbers import finite_or_null
from barflow.functions.payloads import (
    key_types,
    parse_tokens,
    parsed_object,
    json_shape,
)
from barflow.operators.joins import join_lookup
from barflow.operators.latest import last_per_key
from barflow.operators.messages import MESSAGE_SCHEMA, decode_messages
from barflow.schemas import ARRIVAL_ORDER, BAR_KEY, LOAD_ORDER, SERIES_KEY
from barflow.sources.scratch import materialize

# Prices are quoted to two decimals.
SAME_PRICE_TOLERANCE = 0.005

_JSON_TYPES = {"string": "string", "double": "number"}
_STATUS = f"""
    CASE WHEN bar_id IS NULL THEN 'feed_only'
         WHEN feed_price IS NULL THEN 'archive_only'
         WHEN abs(feed_price - archive_price) < {SAME_PRICE_TOLERANCE} THEN 'same'
         ELSE 'different'
    END"""


def audit_schema(records: DataFrame) -> DataFrame:
    """List every top-level key and JSON type in the messages, marking those in the decoder's schema as `expected`."""
    # Each series has few distinct message shapes, so aggregate by shape before exploding into fields.
    shape_counts = (
        with_costly(records.distinct(), tokens=parse_tokens("payload"))
        .withColumn("tokens", parsed_object("tokens"))
        .groupBy("series_id", json_shape("tokens").alias("shape"))
        .agg(
            *aliased_columns(
                n_messages="count(*)",
                first_seen="min(received_at)",
                last_seen="max(received_at)",
            )
        )
    )
    expected_fields_sql = ", ".join(
        f"('{key}', '{_JSON_TYPES[data_type]}')"
        for key, data_type in MESSAGE_SCHEMA.items()
    )
    return (
        with_costly(shape_counts, fields=key_types("shape"))
        .selectExpr("* EXCEPT (fields)", "inline(fields)")
        .groupBy("field_name", "json_type")
        .agg(
            *aliased_columns(
                n_messages="sum(n_messages)",
                n_series="count(DISTINCT series_id)",
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
            )
        )
        .selectExpr(
            "*", f"(field_name, json_type) IN ({expected_fields_sql}) AS expected"
        )
    )


def reconcile_prices(records: DataFrame, bars: DataFrame) -> DataFrame:
    """Compare the latest feed and archive prices per bar, from a series' first feed bar to its last archived bar."""
    valid_messages = (
        decode_messages(records)
        .where("fault IS NULL")
        .selectExpr(*BAR_KEY, *ARRIVAL_ORDER, "price AS feed_price")
    )
    feed_prices = materialize(
        last_per_key(valid_messages, BAR_KEY, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)
    )
    ((feed_start, n_series),) = feed_prices.selectExpr(
        "unix_micros(min(bar_ts))", "count(DISTINCT series_id)"
    ).collect()
    recent_bars = bars.where(col("bar_ts") >= timestamp_micros(lit(feed_start)))
    archive_prices = recent_bars.select(
        *BAR_KEY, *LOAD_ORDER, finite_or_null("price").alias("archive_price")
    )

    overlap_ranges = (
        feed_prices.selectExpr("series_id", "bar_ts AS span_start")
        .unionByName(
            recent_bars.selectExpr("series_id", "bar_ts AS span_end"),
            allowMissingColumns=True,
        )
        .groupBy(*SERIES_KEY)
        .agg(*aliased_columns(span_start="min(span_start)", span_end="max(span_end)"))
        .where("span_start <= span_end")
    )
    joined_prices = feed_prices.join(
        last_per_key(archive_prices, BAR_KEY, LOAD_ORDER), list(BAR_KEY), "full"
    )
    prices_with_ranges = join_lookup(
        joined_prices, overlap_ranges, SERIES_KEY, max_keys=n_series
    )
    prices_in_range = prices_with_ranges.where("bar_ts BETWEEN span_start AND span_end")
    return prices_in_range.selectExpr(
        *BAR_KEY, "feed_price", "archive_price", f"{_STATUS} AS status"
    )
