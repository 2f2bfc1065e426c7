"""The live feed topic, backed by either Kafka or a folder.

Both carry records of `message_id`, `series_id` (the key), `received_at` and a binary `payload`. Within a series,
records arrive ordered by (received_at, message_id). Producers assign message IDs independently, so a record is
uniquely identified only by these two columns together with the series ID.
"""

import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnull, lit, when

from barflow.functions.columns import aliased_columns
from barflow.schemas import ARRIVAL_ORDER, TABLES
from barflow.session import JOB_SETTINGS, collect_aggregates, temporary_settings
from barflow.sources.files import Location, ManagedFolder
from barflow.sources.scratch import materialize

MAX_RECORDS_PER_FILE = 1_000_000
# Single-series producers send records without a key. This is the default series ID for those records.
UNKEYED_SERIES = -1

_SCHEMA = TABLES["feed_messages"]
_KAFKA_PREFIX = "kafka://"
_OFFSET_BITS = 48


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, either directly in a folder or in segment subfolders.

    A segment is published with a single rename, and each micro-batch reads all new files, so ordering does not depend
    on file names or timestamps. Where folder renames are not atomic, as on S3, send only while no job is reading.

    `unkeyed_series_id` is the series ID for records without a key; if None, their ID stays null and jobs reject them.
    """

    path: str
    unkeyed_series_id: int | None = UNKEYED_SERIES

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the earliest."""
        location = Location(spark, self.path)
        path = location.require("topic")
        if location.is_file():
            # Spark can stream a single file only if its path is a glob pattern.
            path = f"{path[:-1]}[{path[-1]}]"
        records = spark.readStream.schema(_SCHEMA).parquet(
            path, recursiveFileLookup=True
        )
        return records.withColumn(
            "series_id", coalesce("series_id", lit(self.unkeyed_series_id))
        )

    def sent(self, spark: SparkSession, schema: str) -> DataFrame | None:
        """Read all records published by `send` using the given schema, or return None if there are none."""
        if not Location(spark, self.path).has_match("segment-*"):
            return None
        return spark.read.schema(schema).parquet(
            f"{self.path}/segment-*", recursiveFileLookup=True
        )

    def clock(self, spark: SparkSession) -> int:
        """Return the current time in epoch microseconds, but no earlier than the latest `received_at` already sent."""
        clock_file = Location(spark, f"{self.path}/_clock.json")
        return max(
            time.time_ns() // 1_000,
            clock_file.read_json() if clock_file.exists() else 0,
        )

    def send(self, records: DataFrame) -> int:
        """Append records, including any extra columns, as one segment, and return the record count."""
        spark = records.sparkSession
        staging = ManagedFolder(spark, f"{self.path}/_outbox")
        try:
            with temporary_settings(spark, JOB_SETTINGS):
                records.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(
                    f"{staging.path}/records"
                )
            staged = spark.read.schema(_SCHEMA).parquet(f"{staging.path}/records")
            ((n_records, max_ts),) = collect_aggregates(
                staged.selectExpr("count(*)", "unix_micros(max(received_at))")
            )
            if n_records:
                Location(spark, f"{self.path}/_clock.json").write_json(
                    max(max_ts, self.clock(spark))
                )
                self.add_segment(staging, "records")
            return n_records
        finally:
            staging.delete()

    def add_segment(self, folder: ManagedFolder, subfolder: str) -> None:
        """Move a subfolder of records into the topic as a new segment."""
        folder.hand_over(
            f"{self.path}/segment-{time.time_ns()}-{uuid.uuid4().hex}", subfolder
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic keyed by series ID. Requires Spark's Kafka connector on the classpath.

    See `FolderTopic` for `unkeyed_series_id`. `options` are passed through to the connector.
    """

    servers: str
    name: str
    unkeyed_series_id: int | None = UNKEYED_SERIES
    options: dict[str, str] = field(default_factory=dict)

    def read_options(self, n_cores: int) -> dict[str, str]:
        """Return source options that cap the batch size during a backlog and split hot partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(n_cores),
            "maxOffsetsPerTrigger": str(n_cores * MAX_RECORDS_PER_FILE),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.enable.idempotence": "true",
            **self.options,
        }

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the earliest."""
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return self.from_kafka(
            spark.readStream.format("kafka").options(**options).load()
        )

    def sent(self, spark: SparkSession, schema: str) -> None:
        """Return None: only the key and value are written to Kafka, so the send history is unavailable."""

    def clock(self, spark: SparkSession) -> int:
        """Return the current time in epoch microseconds."""
        return time.time_ns() // 1_000

    def send(self, records: DataFrame) -> int:
        """Send records with at-least-once delivery and return the record count. Requires a per-series `seq_no`."""
        staged = materialize(records)
        for chunk in self.to_kafka(staged):
            chunk.write.format("kafka").options(**self.write_options()).save()
        return staged.count()

    def from_kafka(self, rows: DataFrame) -> DataFrame:
        """Convert Kafka source rows to records. Partition and offset form an ID that increases within each series."""
        key = expr("try_cast(string(key) AS bigint)")
        return rows.select(
            aliased_columns(
                message_id=f"shiftleft(bigint(`partition`), {_OFFSET_BITS}) + `offset`",
                series_id=when(isnull("key"), self.unkeyed_series_id).otherwise(key),
                received_at="`timestamp`",
                payload="value",
            )
        )

    def to_kafka(
        self, records: DataFrame, per_wave: int = 8 * MAX_RECORDS_PER_FILE
    ) -> Iterator[DataFrame]:
        """Convert materialized records to Kafka sink rows, yielding chunks that must be sent sequentially.

        Kafka guarantees ordering only per producer, so within a chunk each series is sent by one task. A chunk holds
        the next `per_wave` records of every series, which bounds task size and keeps long series from blocking others.
        """
        (max_seq_no,) = records.selectExpr("coalesce(max(seq_no), 0)").first()
        for start in range(0, max_seq_no, per_wave):
            chunk = records.where(f"seq_no > {start} AND seq_no <= {start + per_wave}")
            sorted_chunk = chunk.repartition("series_id").sortWithinPartitions(
                *ARRIVAL_ORDER
            )
            yield sorted_chunk.selectExpr(
                "string(series_id) AS key", "payload AS value"
            )


Topic = FolderTopic | KafkaTopic


def resolve_topic(
    address: str, unkeyed_series_id: int | None = UNKEYED_SERIES
) -> Topic:
    """Return a `KafkaTopic` for `kafka://host:port,host:port/name`, or a `FolderTopic` for any other address."""
    if not address.startswith(_KAFKA_PREFIX):
        return FolderTopic(address, unkeyed_series_id)
    servers, _, name = address.removeprefix(_KAFKA_PREFIX).partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return KafkaTopic(servers, name, unkeyed_series_id)
