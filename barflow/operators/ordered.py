"""Exact window functions over ordered groups of any size.

A standard window processes each group in a single task. This module first splits large groups into slices:

* bounded windows use overlapping rows copied from neighbouring slices, which are dropped afterwards;
* running aggregates are computed per slice and merged with a one-row summary of the preceding slices.

In both cases the rows are shuffled once, however many steps are chained, and the results match a standard window.
"""

import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    try_add,
    when,
    xxhash64,
)

from barflow.functions.columns import ColumnOrName, aliased_columns
from barflow.operators.slices import SLICE, Extent, WindowBounds, Slices
from barflow.sources.scratch import materialize

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

_TASK = "_task"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate that can be merged across slices.

    `in_order` is the window function, `summarise` reduces a slice to one value given the sort key, and
    `continue_from` merges the aggregate of the preceding slices with a row's result within its own slice.
    """

    value: ColumnOrName
    in_order: Callable[[ColumnOrName], Column]
    summarise: Callable[[ColumnOrName, Column], Column]
    continue_from: Callable[[ColumnOrName, ColumnOrName], Column]
    with_current_row: bool


def running_sum(column: ColumnOrName) -> RunningAggregate:
    """Return a cumulative sum that includes the current row. The column must not contain nulls."""
    return RunningAggregate(
        column,
        F.sum,
        lambda column, _: F.sum(column),
        _add_carry,
        with_current_row=True,
    )


def running_max(
    column: ColumnOrName, *, with_current_row: bool = True
) -> RunningAggregate:
    """Return a cumulative maximum."""
    return RunningAggregate(
        column, F.max, lambda column, _: F.max(column), greatest, with_current_row
    )


def running_last(
    column: ColumnOrName, *, with_current_row: bool = True
) -> RunningAggregate:
    """Return a forward fill: the last non-null value, with unbounded lookback."""
    return RunningAggregate(
        column,
        lambda column: last(column, ignorenulls=True),
        lambda column, sort_key: max_by(column, when(isnotnull(column), sort_key)),
        lambda carried, own: coalesce(own, carried),
        with_current_row,
    )


def _add_carry(carried: ColumnOrName, own: ColumnOrName) -> Column:
    return coalesce(try_add(carried, own), own)


@dataclass(frozen=True)
class OrderedRows:
    """Rows that are grouped by `slices.keys`, ordered by `order` and assigned to slices."""

    rows: DataFrame
    order: Sequence[str]
    slices: Slices
    has_task: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        extent: Extent | None = None,
        spread_like: DataFrame | None = None,
    ) -> "OrderedRows":
        """Prepare rows for running aggregates. `order` must be unique within a group; empty `keys` means one group.

        Slice boundaries only affect load balancing here, so they can be computed from `spread_like`, a table that is
        cheaper to read than `df` and has a similar key distribution.
        """
        slices = Slices.find(
            df if spread_like is None else spread_like, keys, order, extent=extent
        )
        return cls(slices.assign(df), order, slices)

    @classmethod
    def rolling(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        bounds: WindowBounds,
        columns: WindowColumns,
        *,
        extent: Extent | None = None,
        same_rows: DataFrame | None = None,
    ) -> "OrderedRows":
        """Add `columns(window)`, whose frames, lags and leads must stay within `bounds`.

        Slice boundaries can be computed from `same_rows` if it is cheaper to read and has exactly the same sort keys.
        """
        slices = Slices.find(
            df if same_rows is None else same_rows, keys, order, bounds, extent
        )
        if not slices.cuts:
            unsplit = cls(slices.assign(df), order, slices)
            return unsplit.with_columns(**columns(unsplit.window))
        overlapping = cls(slices.assign_overlapping(df, "_is_copy"), order, slices)
        windowed_df = overlapping.rows.withColumns(columns(overlapping.window))
        return cls(windowed_df.where("NOT _is_copy").drop("_is_copy"), order, slices)

    @property
    def partition(self) -> list[str]:
        """The columns used to partition rows across tasks."""
        keys = list(self.slices.keys)
        partition_cols = keys if keys and not self.slices.cuts else [*keys, SLICE]
        return [*partition_cols, _TASK] if self.has_task else partition_cols

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec over a single slice."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def with_columns(self, **columns: Column) -> "OrderedRows":
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column | str) -> "OrderedRows":
        return replace(self, rows=self.rows.where(condition))

    def in_task_order(self, num_partitions: int) -> "OrderedRows":
        """Use the single shuffle to assign slices in order, so each group is sorted across partitions."""
        partition_id = pmod(xxhash64(*self.partition), lit(num_partitions))
        if boundaries := self.slices.cuts:
            slice_partition_id = expr(
                f"{SLICE} * {num_partitions}L DIV {len(boundaries) + 1}"
            )
            partition_id = when(
                self.slices.in_cut_group(), slice_partition_id
            ).otherwise(partition_id)
        partitioned_df = self.rows.withColumn(
            _TASK, partition_id.cast("int")
        ).repartitionById(num_partitions, _TASK)
        return replace(self, rows=partitioned_df, has_task=True)

    def stored(self) -> "OrderedRows":
        """Materialize the rows if any group is split, to avoid recomputation when `running` reads them twice."""
        return replace(self, rows=materialize(self.rows)) if self.slices.cuts else self

    def running(self, **aggregates: RunningAggregate) -> "OrderedRows":
        """Add each running aggregate as a column named after its keyword argument."""
        window = self.window
        within_slice = self.with_columns(
            **{
                name: agg.in_order(agg.value).over(
                    _cumulative_window(window, agg.with_current_row)
                )
                for name, agg in aggregates.items()
            }
        )
        if not self.slices.cuts:
            return within_slice

        prefix_aggs = {f"_before_{name}": agg for name, agg in aggregates.items()}
        merged_df = within_slice.with_slice_values(
            self._carried(prefix_aggs)
        ).rows.withColumns(
            {
                name: agg.continue_from(f"_before_{name}", name)
                for name, agg in aggregates.items()
            }
        )
        return replace(self, rows=merged_df.drop(*prefix_aggs))

    def numbered(
        self,
        row_number_col: str,
        size_col: str | None = None,
        *,
        counted_in: DataFrame | None = None,
    ) -> "OrderedRows":
        """Add a 1-based row number within each group and, optionally, the group size.

        Slice sizes can be computed from `counted_in`, a table that has exactly the same rows but is cheaper to read.
        """
        slice_exprs = {row_number_col: row_number().over(self.window).cast("bigint")}
        if size_col:
            slice_exprs[size_col] = count("*").over(
                self.window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
        within_slice = self.with_columns(**slice_exprs)
        if not self.slices.cuts:
            return within_slice

        sliced_df = self.rows if counted_in is None else self.slices.assign(counted_in)
        group_window = Window.partitionBy(*self.slices.keys)
        offsets = (
            sliced_df.where(self.slices.in_cut_group())
            .groupBy(*self.slices.identity)
            .count()
            .select(
                *self.slices.identity,
                F.sum("count")
                .over(
                    _cumulative_window(
                        group_window.orderBy(SLICE), with_current_row=False
                    )
                )
                .alias("_rows_before"),
                F.sum("count").over(group_window).alias("_group_size"),
            )
        )
        group_exprs = {row_number_col: _add_carry("_rows_before", row_number_col)}
        if size_col:
            group_exprs[size_col] = coalesce("_group_size", size_col)
        merged_df = within_slice.with_slice_values(offsets).rows.withColumns(
            group_exprs
        )
        return replace(self, rows=merged_df.drop("_rows_before", "_group_size"))

    def with_slice_values(self, per_slice_df: DataFrame) -> "OrderedRows":
        """Join a table with one row per slice of the split groups. The slice count is bounded, so broadcasting is safe."""
        slice_key = struct(*self.slices.identity)
        lookup_df = per_slice_df.withColumn("_slice_key", slice_key).drop(
            *self.slices.identity
        )
        joined_df = self.rows.withColumn("_slice_key", slice_key).join(
            broadcast(lookup_df), "_slice_key", "left"
        )
        return replace(self, rows=joined_df.drop("_slice_key"))

    def to_frame(self) -> DataFrame:
        return self.rows.drop(SLICE, _TASK)

    def _carried(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """For each slice of the split groups, compute the aggregates over all preceding slices."""
        has_value = functools.reduce(
            operator.or_, (isnotnull(agg.value) for agg in aggregates.values())
        )
        sort_key = struct(*self.order)
        summaries = (
            self.rows.where(self.slices.in_cut_group() & has_value)
            .groupBy(*self.slices.identity)
            .agg(
                *(
                    agg.summarise(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
        )
        # All-null slices have no summary, so forward-fill each total up to and including the next slice that has one.
        by_slice = Window.partitionBy(*self.slices.keys).orderBy(SLICE)
        totals = {
            name: agg.in_order(name).over(_cumulative_window(by_slice, True))
            for name, agg in aggregates.items()
        }
        fill_range = sequence(
            SLICE, coalesce(lead(SLICE).over(by_slice), self.slices.last_of_group())
        )
        return (
            summaries.select(
                *self.slices.keys,
                *aliased_columns(**totals, _from=SLICE, _reached=fill_range),
            )
            .selectExpr("*", f"explode(_reached) AS {SLICE}")
            .where(f"{SLICE} > _from")
            .drop("_from", "_reached")
        )


def _cumulative_window(window: WindowSpec, with_current_row: bool) -> WindowSpec:
    return window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if with_current_row else -1
    )
