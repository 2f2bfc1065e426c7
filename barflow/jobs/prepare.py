"""Jobs that turn vendor downloads into training and simulation files."""

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from barflow.errors import EmptySplitError, UnreadableTextError
from barflow.functions.columns import aliased_columns
from barflow.operators.cleaning import (
    get_valid_rows,
    parse_vendor_rows,
    get_rejected_cells,
    get_rejected_rows,
    split_downloads_into_lines,
)
from barflow.operators.splits import SPLIT_DATE
from barflow.operators.versions import deduplicate_vendor_rows
from barflow.session import run_concurrently
from barflow.sources.cleaned_files import read_cleaned_lines
from barflow.sources.csv_files import write_bar_csv
from barflow.sources.scratch import cached
from barflow.sources.tables import read_downloads, read_vendor_rows, replace_table

log = logging.getLogger(__name__)

# IDs are unique, and increase with the line number as long as a single task reads the file in order.
_ROW_ID = "monotonically_increasing_id()"


@dataclass(frozen=True)
class PreparationResult:
    """Output directories and row counts of a `prepare` run."""

    training_dir: str
    simulation_dir: str
    rejected_dir: str
    n_loaded: int
    n_training: int
    n_simulation: int
    n_rejected: int


def load_downloads(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Split downloads (a table or a directory of CSV files) into lines, write them, and return the written table.

    The output is partitioned by status. `prepare` reads `status=ok` as vendor rows; `status=malformed` and
    `status=bad_header` quarantine the raw text of each invalid line or file.
    """
    downloads = read_downloads(spark, input_path)
    n_cores = spark.sparkContext.defaultParallelism
    if downloads.rdd.getNumPartitions() <= n_cores:
        # Each row holds a whole file, so a small table may be a single row group, which only one task would read.
        downloads = downloads.repartition(n_cores, "file_id")
    lines = split_downloads_into_lines(downloads)
    rows = lines.selectExpr(f"{_ROW_ID} AS row_id", "file_id AS delivery_id", "*")
    return replace_table(rows, output_dir, partition_by="status")


def load_cleaned_files(
    spark: SparkSession, input_path: str, output_dir: str
) -> DataFrame:
    """Read a cleaned CSV file or directory by column name, write its lines, and return the written table.

    The output is partitioned by status. Downstream jobs read `status=ok` as bars; `status=bad_cell` and
    `status=bad_header` quarantine each invalid line with its raw text and source file.
    """
    return replace_table(
        read_cleaned_lines(spark, input_path), output_dir, partition_by="status"
    )


def prepare(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    split_date: dt.date = SPLIT_DATE,
    *,
    strict: bool = False,
    newest_only: bool = False,
) -> PreparationResult:
    """Clean vendor rows, and write those before `split_date` to `training/` and the rest to `simulation/`.

    Rejected rows go to `rejected/`; with `strict`, unparseable text fails the job instead. Nothing is written if either
    split would be empty. With `newest_only`, the output is deduplicated to the latest delivery per series and date; the
    reported counts still cover every input row.
    """
    is_training = f"bar_date < DATE '{split_date.isoformat()}'"
    with cached(parse_vendor_rows(read_vendor_rows(spark, input_path))) as parsed:
        (counts,) = parsed.select(
            aliased_columns(
                n_loaded="count(*)",
                n_training=f"count_if(NOT rejected AND {is_training})",
                n_simulation=f"count_if(NOT rejected AND NOT {is_training})",
                n_rejected="count_if(rejected)",
            )
        ).collect()
        if strict and counts.n_rejected:
            _raise_on_unreadable_text(parsed)
        if not counts.n_training or not counts.n_simulation:
            split_summary = f"{counts.n_training} training and {counts.n_simulation} simulation rows"
            raise EmptySplitError(f"splitting at {split_date} leaves {split_summary}")

        result = PreparationResult(
            f"{output_dir}/training",
            f"{output_dir}/simulation",
            f"{output_dir}/rejected",
            *counts,
        )
        bars = (
            deduplicate_vendor_rows(get_valid_rows(parsed))
            if newest_only
            else get_valid_rows(parsed)
        )
        run_concurrently(
            spark,
            lambda: write_bar_csv(bars.where(is_training), result.training_dir),
            lambda: write_bar_csv(
                bars.where(f"NOT {is_training}"), result.simulation_dir
            ),
            lambda: replace_table(get_rejected_rows(parsed), result.rejected_dir),
        )
    log.info("loaded %d rows: %d training, %d simulation, %d rejected", *counts)
    return result


def _raise_on_unreadable_text(parsed: DataFrame) -> None:
    cell = (
        get_rejected_cells(parsed)
        .where("reason <> 'missing_date'")
        .orderBy("row_id", "column_name")
        .first()
    )
    if cell:
        raise UnreadableTextError(
            f"row {cell.row_id}: cannot read {cell.column_name} {cell.raw_text!r}"
        )
