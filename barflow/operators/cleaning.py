"""Split vendor downloads into rows of string cells, then parse those rows into typed bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, transform, when

from barflow.functions.columns import aliased_columns, with_costly
from barflow.functions.csv_lines import split_cells, split_lines, unquote
from barflow.functions.vendor_text import (
    batch_volume,
    parse_date,
    parse_percent,
    parse_price,
)
from barflow.schemas import BAR_NUMERIC_COLUMNS, VENDOR_HEADERS

# Maps each text column to its typed column name and parser.
_COLUMN_PARSERS = {
    "date_text": ("bar_date", parse_date),
    "price_text": ("price", parse_price),
    "open_text": ("open_price", parse_price),
    "high_text": ("high_price", parse_price),
    "low_text": ("low_price", parse_price),
    "vol_text": ("volume", batch_volume),
    "change_text": ("change_pct", parse_percent),
}
TEXT_COLUMNS = tuple(_COLUMN_PARSERS)

_ROW_ID_COLUMNS = ("row_id", "delivery_id", "series_id", "delivered_at")
_LINE_STATUS = "CASE WHEN NOT has_header THEN 'bad_header' WHEN size(cells) = width THEN 'ok' ELSE 'malformed' END"
_DATE_ERROR_SQL = "CASE WHEN date_text_unreadable THEN 'bad_date' WHEN bar_date IS NULL THEN 'missing_date' END"


def split_downloads_into_lines(files: DataFrame) -> DataFrame:
    """Return one row per non-empty data line, with its `status`, its cells and, if rejected, its `raw_text`.

    Columns are matched by header name. A file missing a required column yields a single 'bad_header' row. A line with
    a stray quote or a different cell count from the header is 'malformed'. All other lines are 'ok'.
    """
    file_columns = ("file_id", "series_id", "delivered_at")
    positions_sql = ", ".join(
        f"int(array_position(header, '{name}'))" for name in VENDOR_HEADERS.values()
    )
    lines = (
        files.select(*file_columns, "csv_text", split_lines("csv_text").alias("lines"))
        .transform(with_costly, header=transform(split_cells(get("lines", 0)), unquote))
        .selectExpr("*", "size(header) AS width", f"array({positions_sql}) AS places")
        .selectExpr("*", "coalesce(array_min(places) > 0, false) AS has_header")
        .selectExpr(
            "* EXCEPT (csv_text, lines)",
            "posexplode(if(has_header, lines, array(csv_text))) AS (index, line)",
        )
        .where("NOT has_header OR (index > 0 AND line <> '')")
        .transform(with_costly, cells=when(col("has_header"), split_cells("line")))
        .selectExpr("*", f"{_LINE_STATUS} AS status")
    )
    cell_exprs = {
        column: f"if(status = 'ok', element_at(cells, places[{index}]), NULL)"
        for index, column in enumerate(VENDOR_HEADERS)
    }
    unquoted = {column: unquote(col(column)) for column in cell_exprs}
    return with_costly(lines, **cell_exprs).select(
        *file_columns,
        "status",
        *aliased_columns(
            line_no="index + 1", **unquoted, raw_text="if(status = 'ok', NULL, line)"
        ),
    )


def parse_cells(raw_df: DataFrame) -> DataFrame:
    """Add a typed value and a `<column>_unreadable` flag per cell, plus row-level `unreadable` and `rejected` flags.

    A blank cell is null, not unreadable. A row is rejected if any cell fails to parse or the date is missing.
    """
    typed_df = with_costly(
        raw_df,
        **{
            name: parser(text_col)
            for text_col, (name, parser) in _COLUMN_PARSERS.items()
        },
    )
    error_flags = {
        f"{text_col}_unreadable": f"{name} IS NULL AND coalesce(trim({text_col}), '') <> ''"
        for text_col, (name, _) in _COLUMN_PARSERS.items()
    }
    return (
        typed_df.select("*", *aliased_columns(**error_flags))
        .selectExpr("*", f"{' OR '.join(error_flags)} AS unreadable")
        .selectExpr("*", "unreadable OR bar_date IS NULL AS rejected")
    )


def parse_vendor_rows(raw_df: DataFrame) -> DataFrame:
    """Parse vendor rows into typed bars. Only `rejected` rows keep `cells`, with each cell's raw text and error."""
    reasons = {
        name: f"if({name}_unreadable, 'bad_number', NULL)" for name in TEXT_COLUMNS
    } | {"date_text": _DATE_ERROR_SQL}
    cells_sql = ", ".join(
        f"struct('{name}' AS column_name, {name} AS raw_text, {reason} AS reason)"
        for name, reason in reasons.items()
    )
    return parse_cells(raw_df).selectExpr(
        *_ROW_ID_COLUMNS,
        "bar_date",
        *BAR_NUMERIC_COLUMNS,
        "rejected",
        f"if(rejected, array({cells_sql}), NULL) AS cells",
    )


def get_valid_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed vendor rows that passed validation."""
    return parsed_df.where("NOT rejected").drop("delivery_id", "rejected", "cells")


def get_rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return rejected rows with their original text and a `faults` array of (column name, raw text, reason)."""
    text_exprs = (
        f"cells[{index}].raw_text AS {name}" for index, name in enumerate(TEXT_COLUMNS)
    )
    errors_sql = "filter(cells, cell -> cell.reason IS NOT NULL) AS faults"
    return parsed_df.where("rejected").selectExpr(
        *_ROW_ID_COLUMNS, *text_exprs, errors_sql
    )


def get_rejected_cells(parsed_df: DataFrame) -> DataFrame:
    """Return one row per cell that caused its vendor row to be rejected."""
    cells = parsed_df.where("rejected").selectExpr(
        "row_id", "delivery_id", "series_id", "inline_outer(cells)"
    )
    invalid_cells = cells.where("reason IS NOT NULL")
    return invalid_cells.select(
        "row_id", "column_name", "delivery_id", "series_id", "raw_text", "reason"
    )
