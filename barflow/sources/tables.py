"""Table-level readers and writers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.schemas import TABLES
from barflow.sources.batch_table import BatchTable
from barflow.sources.cleaned_files import read_cleaned_bars
from barflow.sources.csv_files import (
    is_csv_path,
    read_download_folder,
    read_prepared_csv,
    read_vendor_csv,
)
from barflow.sources.files import Location
from barflow.sources.runs import resolve_run_path, new_run


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet files using the schema declared for `table`."""
    return spark.read.schema(TABLES[table]).parquet(
        resolve_run_path(spark, path, table.replace("_", " "))
    )


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `table` under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table declared in `TABLES` from `data_dir`."""
    return read_parquet(spark, table_path(data_dir, table), table)


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read typed bars from Parquet, cleaned CSV files, or an archive maintained by upserts."""
    if BatchTable.exists(spark, path):
        return (
            BatchTable.open(spark, path)
            .read()
            .select(StructType.fromDDL(TABLES["price_bars"]).names)
        )
    folder = resolve_run_path(spark, path, "price bars")
    if is_csv_path(spark, folder):
        return (
            read_cleaned_bars(spark, path)
            if folder == path
            else read_prepared_csv(spark, folder)
        )
    return read_parquet(spark, _resolve_valid_partition(spark, folder), "price_bars")


def read_vendor_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read vendor rows as unparsed strings from Parquet, the valid partition of ingested downloads, or CSV."""
    path = resolve_run_path(spark, path, "vendor rows")
    if is_csv_path(spark, path):
        return read_vendor_csv(spark, path)
    return read_parquet(spark, _resolve_valid_partition(spark, path), "vendor_bars")


def read_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read raw downloads, one row per file, from Parquet or a folder of CSV files."""
    return (
        read_download_folder(spark, path)
        if is_csv_path(spark, path)
        else read_parquet(spark, path, "vendor_files")
    )


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a job's Parquet output, whether written by replace, append or upsert."""
    if BatchTable.exists(spark, path):
        return BatchTable.open(spark, path).read()
    return spark.read.parquet(resolve_run_path(spark, path, "table"))


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write `df` to Parquet as a new run that replaces the previous one, and return the written table."""
    with new_run(df.sparkSession, path) as folder:
        df.write.parquet(folder, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def create_summary_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of fitted weights, that can be read without launching Spark tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _resolve_valid_partition(spark: SparkSession, path: str) -> str:
    """Return the `status=ok` partition path if the data is partitioned by status, otherwise `path` itself."""
    return f"{path}/status=ok" if Location(spark, path).has_match("status=*") else path
