"""Strict CSV line parsing. Spark's CSV reader repairs stray quotes, which would hide a corrupt download."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    substr,
    when,
)

from barflow.functions.columns import ColumnOrName

# A quoted field (inner quotes doubled) or an unquoted one. Possessive quantifiers keep matching linear on long lines.
_CELL = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(text: ColumnOrName) -> Column:
    """Split file contents into lines, stripping a leading byte-order mark. Null input yields one empty line."""
    return split(regexp_replace(coalesce(text, lit("")), r"\A\uFEFF", ""), r"\r?\n")


def split_cells(line: ColumnOrName) -> Column:
    """Split a line into raw fields, preserving quotes. Return null if a quote is misplaced or unclosed."""
    cells = regexp_extract_all(concat(line, lit(",")), lit(f"({_CELL}),"), 1)
    unquoted_case = when(~contains(line, lit('"')), split(line, ","))
    return unquoted_case.when(rlike(line, lit(rf"\A{_CELL}(?:,{_CELL})*+\z")), cells)


def unquote(cell: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner quotes. Return null if the field is empty."""
    unescaped = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
    return (
        when(cell.isin("", '""'), None)
        .when(cell.startswith('"'), unescaped)
        .otherwise(cell)
    )
