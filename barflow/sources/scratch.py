"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barflow.errors import StorageError
from barflow.sources.files import ManagedFolder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise StorageError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="barflow-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return _new_managed_folder(spark, prefix).path


def materialize(rows: DataFrame, *, max_rows_per_file: int | None = None) -> DataFrame:
    """Materialize a DataFrame so that it can be reused without recomputation.

    Rows are written as Parquet to the shared folder and deleted when the application exits. Unlike a cache, the copy
    survives executor loss; unlike a checkpoint, it supports column pruning on later reads.
    """
    folder = _new_managed_folder(rows.sparkSession, "scratch")
    # Computed numeric values have high cardinality, so dictionary encoding would be wasted work.
    writer = rows.write.option("parquet.enable.dictionary", False)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(folder.path)
    folder.delete_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame while several outputs are written from it, then unpersist it. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _new_managed_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    return ManagedFolder(spark, f"{get_shared_folder(spark)}/barflow/{prefix}")
