"""Feed monitoring: producer inactivity and the volume of duplicate traffic."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from barflow.functions.columns import aliased_columns
from barflow.functions.times import utc_date
from barflow.operators.latest import last_n_per_key
from barflow.operators.messages import decode_messages
from barflow.schemas import SERIES_KEY
from barflow.streaming.job import Batch, TableChanges, MicroBatchJob, StreamJob

DEFAULT_SESSION_GAP = dt.timedelta(hours=80)

_SESSION_SCHEMA = "series_id bigint, session_start timestamp, session_end timestamp, n_messages bigint, silence_seconds bigint"
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


class FeedSessionsJob(MicroBatchJob):
    """Sessionizes each series' messages into `sessions`. A session stays open until inactivity exceeds `max_gap`.

    Each batch reads only `open_sessions`, which holds the latest session per series.
    """

    needs = ()

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_gap: dt.timedelta = DEFAULT_SESSION_GAP,
    ) -> None:
        super().__init__(spark, output_dir)
        self.gap_micros = max_gap // dt.timedelta(microseconds=1)
        self.output = self.table(
            "sessions", _SESSION_SCHEMA, ("series_id", "session_start")
        )
        self.open_sessions = self.table("open_sessions", _SESSION_SCHEMA, SERIES_KEY)

    def changes(self, batch: Batch) -> TableChanges:
        """Merge the batch's messages into sessions.

        A time bucket of width `max_gap` cannot contain a session break, so each is aggregated to one row before sorting.
        """
        bucket_sql = f"unix_micros(received_at) - pmod(unix_micros(received_at), {self.gap_micros})"
        buckets = (
            batch.messages.dropna(subset="series_id")
            .distinct()
            .groupBy("series_id", *aliased_columns(stretch=bucket_sql))
            .agg(
                *aliased_columns(
                    session_start="min(received_at)",
                    session_end="max(received_at)",
                    n_messages="count(*)",
                )
            )
        )
        open_sessions = self.open_sessions.read(
            before=batch.number, only=batch.of_its_series
        )
        partial_sessions = buckets.unionByName(open_sessions, allowMissingColumns=True)

        window = Window.partitionBy(*SERIES_KEY).orderBy("session_start", "stretch")
        idle_micros = unix_micros("session_start") - unix_micros(
            lag("session_end").over(window)
        )
        sessions = (
            partial_sessions.withColumn(
                "silence", when(idle_micros > self.gap_micros, idle_micros)
            )
            .withColumn("session_no", count("silence").over(window))
            .groupBy("series_id", "session_no")
            .agg(
                *aliased_columns(
                    session_start="min(session_start)",
                    session_end="max(session_end)",
                    n_messages="sum(n_messages)",
                    silence_seconds="max(coalesce(silence DIV 1000000, silence_seconds))",
                )
            )
        )
        sessions = batch.keep(sessions)
        return {
            self.output: sessions,
            self.open_sessions: last_n_per_key(
                sessions, SERIES_KEY, ["session_start"], 1
            ),
        }


class FeedVolumeMonitor(StreamJob):
    """Maintains `daily_counts`: rows received per day, with approximate distinct counts of series and bars.

    Each task builds HyperLogLog sketches of its own rows, and the state is two fixed-size sketches per day regardless
    of the number of series, so a single state partition is enough.
    """

    settings = {"spark.sql.shuffle.partitions": "1"}

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.output = self.table(
            "daily_counts",
            "arrival_day date, n_rows bigint, approx_series bigint, approx_bars bigint, approx_bars_to_date bigint",
            ["arrival_day"],
        )

    def writer(self, records: DataFrame) -> DataStreamWriter:
        daily_sketches = (
            decode_messages(records)
            .dropna(subset=["series_id", "bar_ts"])
            .groupBy(utc_date("received_at").alias("arrival_day"))
            .agg(
                *aliased_columns(
                    n_rows="count(*)",
                    series=f"hll_sketch_agg(series_id, {_SKETCH_BITS})",
                    bars=f"hll_sketch_agg(xxhash64(series_id, bar_ts), {_SKETCH_BITS})",
                )
            )
        )
        return daily_sketches.writeStream.outputMode("complete").foreachBatch(
            self._write_estimates
        )

    def _write_estimates(self, daily_sketches: DataFrame, _batch_id: int) -> None:
        """Upsert the daily totals, even on a retry, because Spark only commits its state if the rows are computed."""
        bars_to_date = hll_union_agg("bars").over(Window.orderBy("arrival_day"))
        estimates = aliased_columns(
            approx_series="hll_sketch_estimate(series)",
            approx_bars="hll_sketch_estimate(bars)",
            approx_bars_to_date=hll_sketch_estimate(bars_to_date),
        )
        self.output.write(daily_sketches.select("arrival_day", "n_rows", *estimates))
