"""Data quality reports for vendor downloads."""

import datetime as dt

from pyspark.sql import DataFrame

from barflow.functions.columns import aliased_columns
from barflow.functions.times import utc_month
from barflow.functions.vendor_text import batch_volume, has_no_unit, stream_volume
from barflow.operators.cleaning import TEXT_COLUMNS, parse_cells
from barflow.operators.splits import SPLIT_DATE

_DELIVERY_STATUS_SQL = """
    CASE WHEN n_bad > 0 THEN 'bad_text'
         WHEN n_training = 0 OR n_simulation = 0 THEN 'empty_side'
         ELSE 'ok'
    END"""


def compute_monthly_quality(vendor_rows: DataFrame) -> DataFrame:
    """Count missing, unparseable and silently zeroed cells per text column and delivery month.

    All columns are first aggregated per series in wide format, so only the counts are unpivoted to one row per
    column.
    """
    count_exprs = {"n_rows": "count(*)", "zeroed": "count_if(is_zeroed)"}
    for column in TEXT_COLUMNS:
        count_exprs[f"missing_{column}"] = (
            f"count_if(coalesce(trim({column}), '') = '')"
        )
        count_exprs[f"unreadable_{column}"] = f"count_if({column}_unreadable)"
    per_series = (
        parse_cells(vendor_rows)
        .withColumn("is_zeroed", has_no_unit("vol_text"))
        .groupBy(utc_month("delivered_at").alias("delivery_month"), "series_id")
        .agg(*aliased_columns(**count_exprs))
    )
    stack_args = ", ".join(
        f"'{column}', missing_{column}, unreadable_{column}, {'zeroed' if column == 'vol_text' else '0L'}"
        for column in TEXT_COLUMNS
    )
    unpivot_sql = f"stack({len(TEXT_COLUMNS)}, {stack_args}) AS (column_name, missing, unreadable, zeroed)"
    per_column = per_series.selectExpr("delivery_month", "n_rows", unpivot_sql)
    return per_column.groupBy("delivery_month", "column_name").agg(
        *aliased_columns(
            n_rows="sum(n_rows)",
            n_missing="sum(missing)",
            n_unreadable="sum(unreadable)",
            n_zeroed="sum(zeroed)",
            n_series_affected="count_if(unreadable > 0)",
        )
    )


def validate_deliveries(
    vendor_rows: DataFrame, split_date: dt.date = SPLIT_DATE
) -> DataFrame:
    """Validate each delivery independently against the strict preparation rules: 'ok', 'bad_text' or 'empty_side'."""
    is_training = f"bar_date < DATE '{split_date.isoformat()}'"
    counts = (
        parse_cells(vendor_rows)
        .groupBy("delivery_id")
        .agg(
            *aliased_columns(
                n_rows="count(*)",
                n_bad="count_if(unreadable)",
                n_undated="count_if(rejected AND NOT unreadable)",
                n_training=f"count_if(NOT rejected AND {is_training})",
                n_simulation=f"count_if(NOT rejected AND NOT {is_training})",
            )
        )
    )
    return counts.selectExpr("*", f"{_DELIVERY_STATUS_SQL} AS verdict")


def compare_volume_parsers(vendor_rows: DataFrame) -> DataFrame:
    """Parse each volume cell with both the batch and streaming parsers and flag whether the results match."""
    volume_columns = aliased_columns(
        batch_volume=batch_volume("vol_text"), stream_volume=stream_volume("vol_text")
    )
    parsed_volumes = vendor_rows.select("row_id", "vol_text", *volume_columns)
    return parsed_volumes.selectExpr("*", "batch_volume <=> stream_volume AS agree")
