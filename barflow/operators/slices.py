"""Range partitioning of large ordered groups into slices, so that no task has to sort an entire group.

Slice boundaries come from a sample selected by hashing the sort key. They are literals in the query plan, so a task
retried on another executor sees the same slices. They compare the full sort key, so even a burst of rows with the same
timestamp can be split. The boundary count and sample size scale with the shuffle partition count, not the data size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    element_at,
    explode_outer,
    expr,
    get,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from barflow.functions.columns import aliased_columns, nested_literal

SLICE = "_slice"

MIN_ROWS_SETTING = "spark.barflow.slices.minRows"
DEFAULT_MIN_ROWS = 30_000

_MAX_SLICES_PER_PARTITION = 16
# Boundaries are part of every task's plan, so above this total each partition gets fewer slices, but at least one.
_SLICE_COUNT_SOFT_LIMIT = 16_384
_MIN_SAMPLES_PER_SLICE = 32
# Limits the rows replicated across slice boundaries to about 5% of a large group.
_SAMPLES_PER_WINDOW_ROW = 20
_HASH_RANGE = 1 << 40
_NUMERIC_CONVERSIONS = {
    "timestamp": ("unix_micros", "bigint"),
    "date": ("unix_date", "int"),
}

KeyValue = dict[str, Any]


class Extent(NamedTuple):
    """Upper bounds on the total row count and the largest group size. Affects only load balancing, never results."""

    n_rows: int
    longest: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Extent":
        """Derive both bounds from a row count, which reads no columns from Parquet files."""
        n_rows = rows.count()
        return cls(n_rows, n_rows)

    @classmethod
    def of_groups_up_to(cls, max_group_size: int) -> "Extent":
        """Create an extent for groups known to be small, where the number of groups does not matter."""
        return cls(max_group_size, max_group_size)


class WindowBounds(NamedTuple):
    """The number of preceding and following rows in a window frame."""

    before: int = 0
    after: int = 0


class SliceBoundary(NamedTuple):
    """The sort key where a slice starts, with the keys before and after it whose range covers the window bounds."""

    group_hash: int
    lead_in: KeyValue
    start: KeyValue
    lead_out: KeyValue


class SortKey:
    """A composite sort key as a struct. Dates and timestamps are numeric so they round-trip through Python exactly."""

    def __init__(self, rows: DataFrame, names: Sequence[str]) -> None:
        types = dict(rows.dtypes)
        values, fields = [], []
        for name in names:
            convert, data_type = _NUMERIC_CONVERSIONS.get(
                types[name], ("", types[name])
            )
            values.append(f"{convert}(`{name}`) AS `{name}`")
            fields.append(f"`{name}`: {data_type}")
        self.column = expr(f"struct({', '.join(values)})")
        self.data_type = f"struct<{', '.join(fields)}>"

    def at_or_after(self, value: KeyValue) -> Column:
        """Return whether a row sorts at or after a collected key value."""
        return self.column >= nested_literal(value, self.data_type)

    def pick(self, values: Sequence[KeyValue], index: Column | str) -> Column:
        """Return the collected key value at `index`, or null if the index is out of range."""
        return get(nested_literal(values, f"array<{self.data_type}>"), index)


def get_rows_per_slice(spark: SparkSession, n_rows: int) -> int:
    """Return the row count above which a group is sliced: for a large table, at most an average shuffle partition."""
    return max(
        int(spark.conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS))),
        math.ceil(n_rows / _get_max_slices(spark)),
    )


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of shuffle partitions, capped at the number of slices."""
    return min(
        _get_shuffle_partitions(spark), n_rows // get_rows_per_slice(spark, n_rows) + 1
    )


@dataclass(frozen=True)
class Slices:
    """The slice boundaries of a table's large groups, ordered by sort key."""

    keys: Sequence[str]
    sort_key: SortKey
    cuts: Sequence[SliceBoundary]

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        window_bounds: WindowBounds = WindowBounds(),
        extent: Extent | None = None,
    ) -> "Slices":
        """Compute slice boundaries, reading only the key and order columns. Pass `extent` to skip the row count."""
        sort_key = SortKey(rows, [*keys, *order])
        extent = extent or Extent.of(rows)
        rows_per_slice = max(
            get_rows_per_slice(rows.sparkSession, extent.n_rows), sum(window_bounds) + 1
        )
        if extent.longest <= rows_per_slice:
            return cls(keys, sort_key, [])

        samples_per_slice = min(
            rows_per_slice,
            max(_MIN_SAMPLES_PER_SLICE, _SAMPLES_PER_WINDOW_ROW * sum(window_bounds)),
        )
        sample_hash = pmod(xxhash64(*keys, *order), lit(_HASH_RANGE))
        sample = rows.where(
            sample_hash < _HASH_RANGE * samples_per_slice // rows_per_slice
        )
        window = Window.partitionBy(*keys).orderBy(*order)
        # The sample is a subset of the rows, so n samples before a boundary is at least n rows before it.
        candidates = sample.select(
            aliased_columns(
                group_hash=_group_hash(keys),
                lead_in=lag(sort_key.column, window_bounds.before).over(window),
                start=sort_key.column,
                lead_out=lead(sort_key.column, window_bounds.after).over(window),
                place=row_number().over(window) - 1,
            )
        )
        selected = candidates.where(
            f"place > 0 AND place % {samples_per_slice} = 0 AND lead_out IS NOT NULL"
        ).drop("place")
        # Expect about one boundary per slice. The limit is safe because any subset of them slices the rows correctly.
        boundaries = selected.orderBy("start").take(
            2 * max(_SLICE_COUNT_SOFT_LIMIT, _get_max_slices(rows.sparkSession))
        )
        return cls(
            keys,
            sort_key,
            [
                SliceBoundary(**boundary.asDict(recursive=True))
                for boundary in boundaries
            ],
        )

    @property
    def identity(self) -> list[str]:
        """The columns that uniquely identify a slice."""
        return [SLICE, *self.keys]

    def in_cut_group(self) -> Column:
        """Return whether a row belongs to a sliced group."""
        hashes = ", ".join(
            f"{value}L"
            for value in sorted({boundary.group_hash for boundary in self.cuts})
        )
        return expr(f"{_group_hash(self.keys)} IN ({hashes})")

    def last_of_group(self) -> Column:
        """Return the last slice id of a row's group. The group must be sliced."""
        last_slice_by_group = {
            boundary.group_hash: slice_id
            for slice_id, boundary in enumerate(self.cuts, start=1)
        }
        return element_at(
            nested_literal(last_slice_by_group, "map<string, int>"),
            expr(f"string({_group_hash(self.keys)})"),
        )

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `SLICE` column: the number of boundaries at or before a row, or 0 for rows in an unsliced group."""
        if not self.cuts:
            return rows.withColumn(SLICE, lit(0))
        # The generator prevents later filters on the slice from being pushed down into every level of the search.
        return self._search(rows).selectExpr(
            "* EXCEPT (_key, _home)", f"explode_outer(array(_home)) AS {SLICE}"
        )

    def assign_overlapping(self, rows: DataFrame, copy_flag_column: str) -> DataFrame:
        """Assign slices like `assign`, and also replicate rows near a boundary into the adjacent slice."""
        key, slice_id = col("_key"), col("_home")
        in_previous = key < self.sort_key.pick(
            [boundary.lead_out for boundary in self.cuts], slice_id - 1
        )
        in_next = key >= self.sort_key.pick(
            [boundary.lead_in for boundary in self.cuts], slice_id
        )
        target_slices = sequence(
            when(in_previous, slice_id - 1).otherwise(slice_id),
            when(in_next, slice_id + 1).otherwise(slice_id),
        )
        replicated = self._search(rows).withColumn(SLICE, explode_outer(target_slices))
        return replicated.selectExpr(
            "* EXCEPT (_key, _home)", f"{SLICE} <> _home AS {copy_flag_column}"
        )

    def _search(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice id as `_home` and, for sliced groups, its sort key as `_key`.

        This is a binary search, unrolled into one projection per level so that it stays in generated code.
        """
        start_keys = [boundary.start for boundary in self.cuts]
        rows = rows.withColumns(
            {"_key": when(self.in_cut_group(), self.sort_key.column), "_home": lit(0)}
        )
        key = col("_key")
        left = expr("2 * _home")
        right = expr("2 * _home + 1")
        for level in reversed(range(len(start_keys).bit_length())):
            half = 1 << level
            pivot = self.sort_key.pick(start_keys[half - 1 :: 2 * half], "_home")
            rows = rows.withColumn("_home", when(key >= pivot, right).otherwise(left))
        return rows


def _get_max_slices(spark: SparkSession) -> int:
    n_partitions = _get_shuffle_partitions(spark)
    return n_partitions * min(
        _MAX_SLICES_PER_PARTITION, math.ceil(_SLICE_COUNT_SOFT_LIMIT / n_partitions)
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _group_hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{key}`' for key in keys)})" if keys else "0L"
