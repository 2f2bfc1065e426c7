"""Replay recorded messages through a streaming job, for backfills and backtests."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, percentile_approx, unix_seconds

from barflow.functions.columns import nested_literal
from barflow.sources.files import Location, ManagedFolder
from barflow.sources.topics import MAX_RECORDS_PER_FILE, FolderTopic
from barflow.streaming.job import StreamJob

MIN_RECORDS_PER_FILE = 5_000
MAX_BATCHES = 1_000


def replay(records: DataFrame, job: StreamJob, min_batches: int = 2) -> DataFrame:
    """Stream a keyed feed through a job that has not run before, and return the job's output.

    Jobs order the records within each micro-batch themselves, so the input is neither sorted nor shuffled. It is
    partitioned into arrival-time ranges of about one file per core, which are added to a topic one at a time.
    The staged copy is deleted afterwards.
    """
    spark = records.sparkSession
    n_cores = records.sparkSession.sparkContext.defaultParallelism
    fractions = nested_literal(
        [step / MAX_BATCHES for step in range(MAX_BATCHES)], "array<double>"
    )
    n_rows, quantiles = records.select(
        count("*"), percentile_approx(unix_seconds("received_at"), fractions)
    ).first()
    n_batches = min(
        max(min_batches, math.ceil(n_rows / (n_cores * MAX_RECORDS_PER_FILE))),
        MAX_BATCHES,
    )
    boundaries = (
        [quantiles[index * MAX_BATCHES // n_batches] for index in range(1, n_batches)]
        if n_rows
        else []
    )

    staging_dir = ManagedFolder(spark, f"{job.output_dir}/replay")
    writer = records.selectExpr(
        "*", f"{_build_batch_index_sql(boundaries)} AS stretch"
    ).write.partitionBy("stretch")
    writer.option(
        "maxRecordsPerFile", max(MIN_RECORDS_PER_FILE, n_rows // (n_batches * n_cores))
    ).parquet(staging_dir.path)
    topic = FolderTopic(f"{staging_dir.path}/topic", unkeyed_series_id=None)
    Location(spark, topic.path).make_folder()
    query = job.start(topic, every="0 seconds")
    try:
        for partition in filter(
            staging_dir.has_match, (f"stretch={index}" for index in range(n_batches))
        ):
            topic.add_segment(staging_dir, partition)
            query.processAllAvailable()
    finally:
        query.stop()
        staging_dir.delete()
    return job.output.read()


def _build_batch_index_sql(boundaries: list[int], offset: int = 0) -> str:
    """Build a SQL binary search that counts the boundaries at or before a record's arrival time in epoch seconds."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    left_sql = _build_batch_index_sql(boundaries[:mid], offset)
    right_sql = _build_batch_index_sql(boundaries[mid + 1 :], offset + mid + 1)
    return (
        f"if(unix_seconds(received_at) < {boundaries[mid]}L, {left_sql}, {right_sql})"
    )
