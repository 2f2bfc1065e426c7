"""Read cleaned bar CSV files from any source, resolving columns by name from each file's header.

Spark's CSV reader assumes one column order for all files, so files are read as lines of text, and each line is joined
with its file's column positions. Large files are still split across tasks as usual.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    min_by,
    regexp_replace,
    transform,
    trim,
    when,
)

from barflow.errors import UnreadableTextError
from barflow.functions.columns import aliased_columns, with_costly
from barflow.functions.csv_lines import split_cells, unquote
from barflow.functions.times import parse_message_date
from barflow.operators.joins import join_lookup
from barflow.schemas import BAR_NUMERIC_COLUMNS, EXTERNAL_COLUMN_NAMES
from barflow.sources.csv_files import CSV_GLOB, series_id_from_filename
from barflow.sources.files import Location
from barflow.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

# Accepted header aliases for each column. Only the ID columns are optional.
_ID_HEADERS = {"bar_id": ("bar_id", "Row_Id"), "series_id": ("series_id", "Series_Id")}
_REQUIRED_HEADERS = {
    "bar_ts": ("Date",),
    **{column: (name,) for column, name in EXTERNAL_COLUMN_NAMES.items()},
}
_HEADERS = _ID_HEADERS | _REQUIRED_HEADERS
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def read_cleaned_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse each data line into a typed bar with its `status` and `file`; `raw_text` preserves invalid lines.

    The status is 'bad_header' if the file lacks a required column, and 'bad_cell' if a non-empty cell fails to parse,
    the date is missing, or the cell count differs from the header's. Invalid lines keep their IDs; their other bar
    fields are null. A file without ID columns is treated as one series, with the series ID derived from the file name
    and bar IDs assigned in read order.
    """
    path = Location(spark, path).require("bar files")
    text_df = spark.read.text(path, pathGlobFilter=CSV_GLOB, recursiveFileLookup=True)
    lines = text_df.where("value <> ''").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_name",
        "_metadata.file_modification_time AS loaded_at",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_id",
        "value AS line",
    )
    data_lines = join_lookup(lines, _get_header_layouts(lines), ["file"]).where(
        "xxhash64(line) <> header"
    )
    cell_exprs = {
        f"{name}_text": f"try_element_at(cells, {name}_place)" for name in _HEADERS
    }
    cells_df = with_costly(
        with_costly(data_lines, cells=split_cells("line")), **cell_exprs
    )
    cells_df = cells_df.withColumns({name: unquote(trim(name)) for name in cell_exprs})
    parsed_df = with_costly(
        cells_df,
        **{name: f"try_cast({name}_text AS bigint)" for name in _ID_HEADERS},
        bar_ts=parse_message_date("bar_ts_text"),
        **{name: _parse_number(f"{name}_text") for name in BAR_NUMERIC_COLUMNS},
    )

    all_parsed = " AND ".join(
        f"({name}_text IS NULL OR {name} IS NOT NULL)" for name in _HEADERS
    )
    is_valid = f"size(cells) = width AND bar_ts IS NOT NULL AND {all_parsed}"
    status = f"CASE WHEN NOT has_columns THEN 'bad_header' WHEN {is_valid} THEN 'ok' ELSE 'bad_cell' END AS status"
    return parsed_df.selectExpr("*", status).select(
        *aliased_columns(
            bar_id="coalesce(bar_id, line_id)",
            series_id=coalesce("series_id", series_id_from_filename("file_name")),
        ),
        "status",
        *aliased_columns(
            **{name: f"if(status = 'ok', {name}, NULL)" for name in _REQUIRED_HEADERS}
        ),
        *aliased_columns(
            loaded_at="loaded_at", file="file", raw_text="if(status = 'ok', NULL, line)"
        ),
    )


def read_cleaned_bars(spark: SparkSession, path: str) -> DataFrame:
    """Return valid lines as bars. Quarantine invalid lines and log the path, or raise if all lines are invalid."""
    lines = materialize(read_cleaned_lines(spark, path))
    counts = dict(lines.groupBy("status").count().collect())
    if counts.keys() - {"ok"}:
        quarantine = new_scratch_path(spark, "quarantine")
        lines.where("status <> 'ok'").select(
            "file", "status", "raw_text"
        ).write.parquet(quarantine)
        summary = f"lines of {path} by status: {dict(sorted(counts.items()))}; the bad ones are kept in {quarantine}"
        if "ok" not in counts:
            raise UnreadableTextError(
                f"no bar has readable {', '.join(sum(_REQUIRED_HEADERS.values(), ()))}. The {summary}"
            )
        log.warning("%s", summary)
    return lines.where("status = 'ok'").select(*_HEADERS, "loaded_at")


def _get_header_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's header hash (`header`), column count (`width`) and column positions."""
    headers = (
        lines.where("block = 0")
        .groupBy("file")
        .agg(min_by("line", "line_id").alias("line"))
    )
    names = transform(split_cells(regexp_replace("line", r"\A\uFEFF", "")), unquote)
    positions = {
        f"{column}_place": coalesce(*map(_column_position, aliases))
        for column, aliases in _HEADERS.items()
    }
    layout_columns = aliased_columns(
        header="xxhash64(line)", width="size(names)", **positions
    )
    layouts = with_costly(headers, names=names).select("file", *layout_columns)
    has_columns = " AND ".join(
        f"{column}_place IS NOT NULL" for column in _REQUIRED_HEADERS
    )
    return materialize(layouts.selectExpr("*", f"{has_columns} AS has_columns"))


def _column_position(name: str) -> Column:
    return expr(f"nullif(int(array_position(names, '{name}')), 0)")


def _parse_number(column: str) -> Column:
    return when(col(column).rlike(_NUMBER_PATTERN), col(column).cast("double"))
