"""Plans that validate, compact, split and publish the archive."""

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs.archive import compact, write_daily_bars
from barflow.jobs.publish import publish
from barflow.operators import splits
from barflow.reports import archive
from barflow.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS
from barflow.sources.scratch import new_scratch_path
from barflow.sources.tables import read_table, table_path
from barflow.sources.topics import FolderTopic


def compact_bar_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive to one bar per series and time."""
    compacted = compact(
        read_table(spark, data_dir, "price_bars"), new_scratch_path(spark, "compacted")
    )
    return compacted.select(
        *BAR_KEY, "bar_id", *BAR_NUMERIC_COLUMNS, "n_versions", "price_changed"
    )


def bar_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bars with missing, invalid or inconsistent values."""
    return archive.validate_bars(read_table(spark, data_dir, "price_bars"))


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each series, where row-based windows span more days than intended."""
    return archive.find_gaps(read_table(spark, data_dir, "price_bars"))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each series' bars on either side of the split date."""
    return archive.compute_coverage(
        read_table(spark, data_dir, "price_bars"),
        read_table(spark, data_dir, "instruments"),
    )


def latest_bar_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bar of each series and its staleness."""
    return archive.get_latest_bars(
        read_table(spark, data_dir, "price_bars"),
        read_table(spark, data_dir, "instruments"),
    )


def index_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the index ticks into daily bars, write them and return the result."""
    daily_bars = write_daily_bars(
        read_table(spark, data_dir, "index_ticks"),
        new_scratch_path(spark, "index-bars"),
    )
    return daily_bars.select("bar_date", *BAR_NUMERIC_COLUMNS, "n_ticks")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the latest 20% of the bars, per series and overall."""
    split_bars = splits.with_series_and_global_holdouts(
        read_table(spark, data_dir, "price_bars").select("bar_id", *BAR_KEY)
    )
    return split_bars.select(
        "bar_id",
        "series_id",
        "series_row",
        "series_split",
        "overall_row",
        "overall_split",
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a reproducible random 20% of the bars."""
    bars = read_table(spark, data_dir, "price_bars")
    return bars.select(
        "bar_id", *BAR_KEY, splits.assign_random_split("bar_id").alias("split")
    )


def approx_split_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff timestamp that holds out about the last 20% of the index ticks."""
    cutoff = splits.estimate_split_cutoff(
        read_table(spark, data_dir, "index_ticks"), "tick_ts"
    )
    return cutoff.withColumnRenamed("n_rows", "n_ticks")


def publish_bar_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as JSON messages and read them back from the topic directory."""
    topic = FolderTopic(new_scratch_path(spark, "topic"))
    publish(spark, table_path(data_dir, "price_bars"), topic)
    schema = "bar_id bigint, series_id bigint, seq_no bigint, date_text string, payload binary"
    messages = spark.read.schema(schema).parquet(topic.path, recursiveFileLookup=True)
    return messages.selectExpr("* EXCEPT (payload)", "string(payload) AS payload")
