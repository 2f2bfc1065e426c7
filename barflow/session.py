"""Spark session configuration. Library functions work with any session and leave its settings unchanged."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

JOB_SETTINGS = {
    # Unlike the default INT96, these timestamps carry Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let AQE coalesce the partitions of a small cached micro-batch, so it is written as fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached data is read only two or three times before it is unpersisted, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

RECOMMENDED_SETTINGS = {
    **JOB_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the call site of every column expression costs more than running a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch generates more classes than the default codegen cache holds, so the next would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, every streaming query gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "barflow", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; master and resource sizing are left to spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override settings and restore them on exit. A streaming query started in the block keeps the overrides."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_aggregates(aggregates: DataFrame) -> list[Row]:
    """Collect a few aggregates of materialized data in one job. AQE is off, as the shuffle is too small to benefit."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "1",
    }
    with temporary_settings(aggregates.sparkSession, settings):
        return aggregates.collect()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle.

    Wait for all actions to finish, then return their results or raise the first error in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
