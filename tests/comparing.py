"""Helpers for collecting Spark results and comparing them with DuckDB results."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barflow.schemas import TABLES

TOLERANCE = 1e-9


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(sql).to_arrow_table()


def as_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        col.cast(pa.timestamp("us")) if pa.types.is_timestamp(col.type) else col
        for col in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def as_pandas(data: DataFrame | pa.Table, index: str | list[str]) -> pd.DataFrame:
    """Convert to a pandas DataFrame indexed and sorted by `index`, which must be a unique key."""
    return (
        as_arrow(data).to_pandas().set_index(index, verify_integrity=True).sort_index()
    )


def as_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row.values()) for row in as_arrow(df).to_pylist()]


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order. The non-float columns must uniquely identify each row."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    key_cols = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in key_cols])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        matches = pc.equal(actual[name], expected[name])
        if name not in key_cols:
            tolerance = pc.multiply(
                pc.max_element_wise(pc.abs(expected[name]), 1.0), TOLERANCE
            )
            matches = pc.or_(
                matches,
                pc.less(pc.abs(pc.subtract(actual[name], expected[name])), tolerance),
            )
        both_null = pc.and_(actual[name].is_null(), expected[name].is_null())
        mismatch_idx = pc.index(pc.coalesce(matches, both_null), False).as_py()
        assert (
            mismatch_idx < 0
        ), f"{name}: {actual[name][mismatch_idx]} in {expected.slice(mismatch_idx, 1).to_pylist()}"
