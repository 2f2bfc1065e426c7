"""Query plans for vendor downloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barflow.functions.columns import aliased_columns
from barflow.functions.times import utc_date
from barflow.jobs import archive, chain, prepare
from barflow.operators.cleaning import (
    TEXT_COLUMNS,
    parse_vendor_rows,
    get_rejected_cells,
)
from barflow.operators.versions import build_price_revisions
from barflow.reports import vendor
from barflow.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS
from barflow.sources.csv_files import read_prepared_csv
from barflow.sources.scratch import new_scratch_path
from barflow.sources.tables import read_table, replace_table, table_path


def load_vendor_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the raw vendor files into text columns, flagging malformed lines."""
    lines = prepare.load_downloads(
        spark,
        table_path(data_dir, "vendor_files"),
        new_scratch_path(spark, "downloads"),
    )
    return lines.select("file_id", "line_no", "series_id", "status", *TEXT_COLUMNS)


def prepare_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the prepare job and read the cleaned bars back from its training and simulation files."""
    prepared = prepare.prepare(
        spark, table_path(data_dir, "vendor_bars"), new_scratch_path(spark, "prepared")
    )
    training = read_prepared_csv(spark, prepared.training_dir).withColumn(
        "dataset", lit("training")
    )
    simulation = read_prepared_csv(spark, prepared.simulation_dir).withColumn(
        "dataset", lit("simulation")
    )
    id_columns = aliased_columns(
        row_id="bar_id", series_id="series_id", bar_date=utc_date("bar_ts")
    )
    return training.union(simulation).select(
        *id_columns, *BAR_NUMERIC_COLUMNS, "dataset"
    )


def vendor_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cells that cause rows to be rejected during preparation to a table for later correction."""
    rejected_cells = get_rejected_cells(
        parse_vendor_rows(read_table(spark, data_dir, "vendor_bars"))
    )
    return replace_table(rejected_cells, new_scratch_path(spark, "rejected-cells"))


def vendor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and zeroed cells per column and delivery month."""
    return vendor.compute_monthly_quality(read_table(spark, data_dir, "vendor_bars"))


def vendor_delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivery passes strict, all-or-nothing validation."""
    return vendor.validate_deliveries(read_table(spark, data_dir, "vendor_bars"))


def compare_volume_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the batch and streaming parsers on every volume cell."""
    return vendor.compare_volume_parsers(read_table(spark, data_dir, "vendor_bars"))


def merge_vendor_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest deliveries into the archive and return the merged result."""
    vendor_rows = read_table(spark, data_dir, "vendor_bars")
    bars = read_table(spark, data_dir, "price_bars")
    merged = archive.merge_downloads(
        vendor_rows, bars, new_scratch_path(spark, "merged")
    )
    return merged.select(*BAR_KEY, *BAR_NUMERIC_COLUMNS, "outcome")


def vendor_price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revision history of each closing price across deliveries to a table."""
    revisions = build_price_revisions(read_table(spark, data_dir, "vendor_bars"))
    return replace_table(revisions, new_scratch_path(spark, "price-revisions"))


def vendor_to_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline (prepare, train, publish, score) and return its predictions."""
    predictions = chain.run_all(
        spark, table_path(data_dir, "vendor_bars"), new_scratch_path(spark, "chain")
    )
    id_columns = aliased_columns(bar_date=utc_date("bar_ts"), row_id="message_id")
    return predictions.select(
        "series_id",
        *id_columns,
        "price",
        "prediction",
        "probability_0",
        "probability_1"
    )
