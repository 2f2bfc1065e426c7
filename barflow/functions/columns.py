"""Helpers for building column expressions."""

import json
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, lit, struct
from pyspark.sql.types import DataType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def aliased_columns(**columns: Column | str) -> list[Column]:
    """Alias each column to its keyword name. Strings are parsed as SQL expressions."""
    return [
        expr(f"{column} AS `{name}`") if isinstance(column, str) else column.alias(name)
        for name, column in columns.items()
    ]


def with_costly(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown inlines a projected expression into the filter, which would parse the same text once per
    reference. Passing the values through a single-row generator blocks the pushdown.
    """
    computed_df = rows.withColumn("_costly", struct(*aliased_columns(**columns)))
    return computed_df.selectExpr("* EXCEPT (_costly)", "inline(array(_costly))")


def nested_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a literal from nested lists and dicts, sent to the JVM in a single call regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)
