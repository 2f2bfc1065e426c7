"""Jobs that publish stored bars and ticks to the live topic."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    struct,
    timestamp_micros,
    xxhash64,
)

from barflow.functions.columns import aliased_columns
from barflow.functions.times import format_message_date, format_utc_timestamp
from barflow.operators.messages import encode_bar_payload
from barflow.operators.ordered import OrderedRows
from barflow.operators.slices import Extent, get_task_count
from barflow.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS, BAR_ORDER, SERIES_KEY
from barflow.sources.tables import read_bars
from barflow.sources.topics import Topic

log = logging.getLogger(__name__)

_SENT_LOG_SCHEMA = "series_id bigint, bar_ts timestamp, bar_id bigint, received_at timestamp, payload binary"


def publish(spark: SparkSession, input_path: str, topic: Topic) -> int:
    """Publish bars as JSON messages, in time order within each series, and return the number of messages sent.

    Each record uses the current time as its arrival time and the bar ID as its message ID. A directory-backed topic
    also stores the bar's timestamp, per-series `seq_no` and `date_text`, which makes publishing idempotent: a bar is
    resent only if its values have changed, as a new record with a new ID.
    """
    return _send(
        read_bars(spark, input_path), SERIES_KEY, format_message_date("bar_ts"), topic
    )


def publish_ticks(ticks: DataFrame, topic: Topic) -> int:
    """Publish index ticks like `publish`, as unkeyed messages with a full timestamp, price and volume."""
    key_columns = aliased_columns(
        bar_id="tick_id", series_id="bigint(NULL)", bar_ts="tick_ts"
    )
    return _send(
        ticks.select(*key_columns, "price", "volume"),
        (),
        format_utc_timestamp("bar_ts"),
        topic,
    )


def _send(
    bars: DataFrame, keys: tuple[str, ...], date_text: Column, topic: Topic
) -> int:
    spark, extent = bars.sparkSession, Extent.of(bars)
    series = OrderedRows.of(bars, keys, BAR_ORDER, extent=extent)
    ordered = (
        series.in_task_order(get_task_count(spark, extent.n_rows))
        .numbered("seq_no", counted_in=bars)
        .to_frame()
    )
    payload = encode_bar_payload(
        date_text, [name for name in BAR_NUMERIC_COLUMNS if name in bars.columns]
    )
    # Consumers order by arrival time, so increment it by one microsecond for each bar in a series.
    received_at = f"timestamp_micros({topic.clock(spark)}L + seq_no)"
    fields = aliased_columns(
        message_id="bar_id",
        received_at=received_at,
        payload=payload.cast("binary"),
        date_text=date_text,
    )
    records = ordered.select(*BAR_KEY, "bar_id", "seq_no", *fields)
    if (sent_log := topic.sent(spark, _SENT_LOG_SCHEMA)) is not None:
        records = _new_or_changed_records(
            records, sent_log.where(_time_range_filter(bars))
        )
    n_sent = topic.send(records)
    log.info(
        "published %d messages; %d bars were in the topic already",
        n_sent,
        extent.n_rows - n_sent,
    )
    return n_sent


def _time_range_filter(bars: DataFrame) -> Column:
    """Build a predicate on the time range of `bars`, so previously published files outside it can be skipped."""
    bounds = bars.selectExpr(
        "unix_micros(min(bar_ts))", "unix_micros(max(bar_ts))"
    ).first()
    return col("bar_ts").between(*(timestamp_micros(lit(bound)) for bound in bounds))


def _new_or_changed_records(records: DataFrame, sent_log: DataFrame) -> DataFrame:
    """Return the records whose bar was never sent, or was last sent with a different payload."""
    join_key = struct(*BAR_KEY, "bar_id")
    last_sent = sent_log.groupBy(join_key.alias("bar")).agg(
        max_by(xxhash64("payload"), "received_at").alias("digest")
    )
    changes = records.join(last_sent, join_key == col("bar"), "left").where(
        "digest IS DISTINCT FROM xxhash64(payload)"
    )
    with_ids = changes.withColumn(
        "message_id", expr("if(digest IS NULL, bar_id, xxhash64(bar, received_at))")
    )
    return with_ids.select(records.columns).orderBy("series_id", "seq_no")
