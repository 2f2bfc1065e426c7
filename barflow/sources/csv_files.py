"""CSV I/O: read raw vendor downloads, and read and write prepared bars."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, split

from barflow.functions.columns import aliased_columns
from barflow.schemas import EXTERNAL_COLUMN_NAMES, VENDOR_HEADERS
from barflow.sources.files import Location
from barflow.sources.runs import resolve_run_path, new_run

CSV_GLOB = "*.{csv,CSV,csv.gz}"
_STRICT_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "escape": '"',
    "timeZone": "UTC",
}
_BAR_SCHEMA = "Date timestamp, " + ", ".join(
    f"{name} double" for name in EXTERNAL_COLUMN_NAMES.values()
)


def is_csv_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a CSV file or a folder containing CSV files."""
    return path.lower().endswith((".csv", ".csv.gz")) or Location(
        spark, path
    ).has_match(CSV_GLOB)


def read_download_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read each CSV file as a single row of raw text, for downloads that may be malformed."""
    folder = Location(spark, path)
    text_df = spark.read.text(
        folder.require("vendor files"), wholetext=True, pathGlobFilter=CSV_GLOB
    )
    files = text_df.selectExpr(
        "_metadata.file_name",
        "unix_millis(_metadata.file_modification_time) AS millis",
        "value",
    )
    # Spark lists zero-byte files but returns no rows for them. Add them back, as they are malformed downloads too.
    listing = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", text_df._jdf.inputFiles()
    )
    listed = (
        spark.range(1)
        .select(explode(split(lit(listing), "\n")).alias("file"))
        .where("file <> ''")
    )
    non_empty = (
        spark.read.format("binaryFile")
        .load(path, pathGlobFilter=CSV_GLOB)
        .select("_metadata.file_name")
    )
    empty = listed.selectExpr("substring_index(file, '/', -1) AS file_name").join(
        non_empty, "file_name", "left_anti"
    )
    files = files.union(
        empty.selectExpr("file_name", f"{folder.modified_millis()}L", "''")
    )
    return files.select(
        *aliased_columns(
            file_id="xxhash64(file_name)",
            series_id=series_id_from_filename("file_name"),
            delivered_at="timestamp_millis(millis)",
            csv_text="value",
        )
    )


def read_vendor_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed downloads of any size as vendor rows. Fail fast on a header mismatch or malformed line."""
    schema = ", ".join(f"`{header}` string" for header in VENDOR_HEADERS.values())
    lines = spark.read.options(**_STRICT_CSV_OPTIONS).csv(
        Location(spark, path).require("vendor files"), schema
    )
    return lines.select(
        *aliased_columns(
            row_id="monotonically_increasing_id()",
            delivery_id="xxhash64(_metadata.file_name)",
            series_id=series_id_from_filename(),
            delivered_at="_metadata.file_modification_time",
            **{column: f"`{header}`" for column, header in VENDOR_HEADERS.items()},
        )
    )


def write_bar_csv(bars: DataFrame, path: str) -> None:
    """Write cleaned vendor rows as a new run that replaces the previous one, globally sorted by ascending date."""
    numeric_columns = {
        external_name: column for column, external_name in EXTERNAL_COLUMN_NAMES.items()
    }
    lines = bars.select(
        *aliased_columns(
            Date="bar_date", **numeric_columns, Series_Id="series_id", Row_Id="row_id"
        )
    )
    with new_run(bars.sparkSession, path) as folder:
        lines.orderBy("Date", "Row_Id").write.csv(folder, header=True)


def read_prepared_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of `write_bar_csv` as typed bars. Fail fast on a header mismatch or corrupt cell."""
    schema = f"{_BAR_SCHEMA}, Series_Id bigint, Row_Id bigint"
    lines = spark.read.options(**_STRICT_CSV_OPTIONS).csv(
        resolve_run_path(spark, path, "bar files"), schema
    )
    ids = aliased_columns(bar_id="Row_Id", series_id="Series_Id")
    return lines.select(
        *ids,
        *aliased_columns(
            bar_ts="Date",
            **EXTERNAL_COLUMN_NAMES,
            loaded_at="_metadata.file_modification_time",
        ),
    )


def series_id_from_filename(column: str = "_metadata.file_name") -> Column:
    """Derive the series ID from the file name's numeric prefix, falling back to a hash of the name."""
    return expr(
        f"coalesce(try_cast(regexp_substr({column}, '^[0-9]+') AS bigint), xxhash64({column}))"
    )
