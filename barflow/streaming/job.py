"""Base classes for streaming jobs: startup, checkpoint recovery and idempotent micro-batch writes."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from barflow.functions.columns import aliased_columns
from barflow.functions.times import month_number, utc_date
from barflow.operators.joins import filter_by_keys
from barflow.operators.messages import decode_messages
from barflow.operators.slices import Extent, get_rows_per_slice
from barflow.schemas import ARRIVAL_ORDER
from barflow.session import JOB_SETTINGS, run_concurrently, temporary_settings
from barflow.sources.batch_table import BatchTable
from barflow.sources.files import Location
from barflow.sources.scratch import cached
from barflow.sources.topics import Topic

log = logging.getLogger(__name__)

REJECTS_SCHEMA = "message_id bigint, series_id bigint, received_at timestamp, reason string, newest_ts timestamp, payload binary"

# Deduplication key that uniquely identifies a record. It sorts in arrival order.
RECORD_KEY_SQL = "array(unix_micros(received_at), message_id, series_id)"

# Up to this many series ids, Parquet can still check an IN filter against its page statistics.
_MAX_LISTED_SERIES = 500

TableChanges = dict[BatchTable, DataFrame]


class StreamJob(ABC):
    """A resumable streaming query that stores its checkpoint and tables in one output directory."""

    output: BatchTable
    settings: Mapping[str, str] = JOB_SETTINGS

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self._tables: list[BatchTable] = []

    @abstractmethod
    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Build the stream writer that processes the topic's records."""

    def start(self, topic: Topic, every: str = "5 seconds") -> StreamingQuery:
        """Run until stopped. An error terminates the query, and the next start retries the same batch."""
        return self._resume(topic, processingTime=every)

    def catch_up(self, topic: Topic) -> DataFrame:
        """Process all records currently in the topic, then stop and return the job's output so far."""
        self._resume(topic, availableNow=True).awaitTermination()
        return self.output.read()

    def table(
        self, name: str, schema: str, keys: Sequence[str] = (), *, monthly: bool = False
    ) -> BatchTable:
        """Register and return a table for this job. Writes are upserts if `keys` is given, otherwise appends."""
        self._tables.append(
            BatchTable(self.spark, f"{self.output_dir}/{name}", schema, keys, monthly)
        )
        return self._tables[-1]

    def _resume(self, topic: Topic, **trigger_options: str | bool) -> StreamingQuery:
        writer = self.writer(topic.read_stream(self.spark)).trigger(**trigger_options)
        stream_id_file = Location(
            self.spark, f"{self.output_dir}/checkpoint/stream.json"
        )
        if not stream_id_file.exists():
            stream_id_file.write_json(uuid.uuid4().hex)
        for table in self._tables:
            table.claim(stream_id_file.read_json())
        with temporary_settings(self.spark, self.settings):
            return writer.start(checkpointLocation=f"{self.output_dir}/checkpoint")


@dataclass(frozen=True)
class Batch:
    """The messages of one micro-batch. None appeared in an earlier batch, but the batch may contain duplicates.

    Arrival times are in microseconds since the Unix epoch. `caches` are released when the batch ends.
    """

    number: int
    messages: DataFrame
    extent: Extent
    n_series: int
    first_arrival: int
    last_arrival: int
    caches: ExitStack

    @classmethod
    def of(
        cls, batch_id: int, messages: DataFrame, caches: ExitStack, by_series: bool
    ) -> "Batch | None":
        """Decode the messages and compute batch statistics in one pass. Return None for an empty batch.

        Unless `by_series` is set, the row count is used as an upper bound for the series count and longest series.
        """
        messages = caches.enter_context(cached(messages))
        aggregations = aliased_columns(
            n="count(*)",
            first="unix_micros(min(received_at))",
            last="unix_micros(max(received_at))",
        )
        if by_series:
            series_stats = messages.groupBy("series_id").agg(*aggregations)
            totals = series_stats.selectExpr(
                "sum(n)", "max(n)", "count(*)", "min(first)", "max(last)"
            )
        else:
            totals = messages.agg(*aggregations).select("n", "n", "n", "first", "last")
        ((n_rows, max_series_rows, n_series, first_arrival, last_arrival),) = (
            totals.collect()
        )
        return (
            cls(
                batch_id,
                messages,
                Extent(n_rows, max_series_rows),
                n_series,
                first_arrival,
                last_arrival,
                caches,
            )
            if n_rows
            else None
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly cache a DataFrame shared by several tables, so that each write does not recompute it."""
        cached_df = self.caches.enter_context(cached(df))
        cached_df.select().write.format("noop").mode("append").save()
        return cached_df

    def of_its_series(self, df: DataFrame) -> DataFrame:
        """Filter to the series present in this batch. With few series, the filter is pushed down to the scan."""
        if self.n_series <= _MAX_LISTED_SERIES:
            return df.where(self._is_listed_series)
        return filter_by_keys(df, self.messages.select("series_id"), self.n_series)

    @cached_property
    def _is_listed_series(self) -> str:
        ((series_ids,),) = self.messages.selectExpr("collect_set(series_id)").collect()
        return f"series_id IN ({', '.join(f'{series_id}L' for series_id in series_ids) or 'NULL'})"

    @property
    def first_day(self) -> Column:
        """The earliest UTC arrival date, as a constant that allows predicate pushdown."""
        return utc_date(expr(f"timestamp_micros({self.first_arrival}L)"))

    @property
    def usable(self) -> DataFrame:
        """Valid messages: those with a series id, a bar timestamp and a price."""
        return self.messages.where("fault IS NULL").drop("fault")

    @property
    def unusable(self) -> DataFrame:
        """Invalid messages, deduplicated and projected to the rejects schema."""
        rejects = self.messages.where("fault IS NOT NULL").selectExpr(
            "message_id",
            "series_id",
            "received_at",
            "fault AS reason",
            "timestamp(NULL) AS newest_ts",
            "payload",
        )
        return rejects.distinct()

    def has_flood(self) -> bool:
        """Check whether one message's duplicates could overload a task. Duplicates share a series and a hash bucket."""
        max_rows = get_rows_per_slice(self.messages.sparkSession, self.extent.n_rows)
        if self.extent.longest <= max_rows:
            return False
        buckets = self.messages.groupBy(
            expr(f"pmod(xxhash64(message_id), {4 * self.extent.n_rows // max_rows})")
        )
        return any(bucket["count"] > max_rows for bucket in buckets.count().collect())


class MicroBatchJob(StreamJob):
    """A job that processes each micro-batch with batch operators and stores its state in tables.

    Spark's state store would assign each series to a single task. With batch operators, a skewed series is sliced like
    any long series, and live features use the same code as training. A job reads its tables as of the previous batch
    and writes its changes under the current batch id, so retries are idempotent.

    A topic may redeliver records. The `received` table lists all processed records, and is read only when a batch's
    earliest arrival time is at or before the high-water mark of earlier batches.
    """

    # Decoded message columns that the job requires, in addition to the ids and arrival time.
    needs: Sequence[str] = ("fault", "bar_ts", "price", "volume")
    works_by_series = True

    @cached_property
    def received(self) -> BatchTable:
        return self.table(
            "received", "series_id bigint, received_at timestamp, message_id bigint"
        )

    @abstractmethod
    def changes(self, batch: Batch) -> TableChanges:
        """Return the rows to write to each of the job's tables. The micro-batch is never empty."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        messages = decode_messages(records) if self.needs else records
        return messages.selectExpr(
            "series_id", *ARRIVAL_ORDER, *self.needs
        ).writeStream.foreachBatch(self._handle)

    def _handle(self, messages: DataFrame, batch_id: int) -> None:
        high_water_mark = self._reached(batch_id - 1).read_json() if batch_id else None
        with ExitStack() as caches:
            batch = Batch.of(batch_id, messages, caches, self.works_by_series)
            if (
                batch
                and high_water_mark is not None
                and batch.first_arrival <= high_water_mark
            ):
                batch = Batch.of(
                    batch_id,
                    self._not_received_before(batch),
                    caches,
                    self.works_by_series,
                )
            if batch:
                changes = {self.received: batch.messages} | self.changes(batch)
                run_concurrently(
                    self.spark,
                    *(
                        partial(table.write, df, batch_id)
                        for table, df in changes.items()
                    ),
                )
                high_water_mark = (
                    batch.last_arrival
                    if high_water_mark is None
                    else max(high_water_mark, batch.last_arrival)
                )
                log.info(
                    "batch %d: %d messages of %d series",
                    batch_id,
                    batch.extent.n_rows,
                    batch.n_series,
                )
        self._reached(batch_id).write_json(high_water_mark)

    def _not_received_before(self, batch: Batch) -> DataFrame:
        start_sql, end_sql = (
            f"timestamp_micros({micros}L)"
            for micros in (batch.first_arrival, batch.last_arrival)
        )
        arrival_filter = f"received_at BETWEEN {start_sql} AND {end_sql}"
        seen_keys = (
            self.received.read(before=batch.number)
            .where(arrival_filter)
            .selectExpr(f"{RECORD_KEY_SQL} AS known")
            .distinct()
        )
        return batch.messages.join(
            seen_keys, expr(f"{RECORD_KEY_SQL} = known"), "left_anti"
        )

    def _reached(self, batch_id: int) -> Location:
        """Return the file that stores the arrival-time high-water mark as of a batch.

        Batches alternate between two files, so a retry can still read the previous batch's value.
        """
        return Location(
            self.spark, f"{self.output_dir}/checkpoint/reached-{batch_id % 2}.json"
        )


def collect_months(bars: DataFrame) -> list[int]:
    """Collect the distinct months of the bars. The result is bounded by the number of calendar months."""
    return bars.select(collect_set(month_number("bar_ts"))).first()[0]
