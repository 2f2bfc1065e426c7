"""Point-in-time features: each bar's windows are computed over the archive as of the bar's first load.

Each version of a bar is valid from its load time until the next version is loaded. A bar's window consists of the
twenty most recent versions, by bar time, that were valid when it arrived. Any number of later loads may fall between
them, so a row frame cannot express this, and a self-join would pair every bar with its entire history. Instead, each
task searches its own slice of a series. For the few windows left incomplete, a small per-slice summary identifies the
earlier slices that hold the missing bars, and only those are queried. All other bars are computed locally, and only
sliced series are materialized.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    first,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    timestamp_micros,
    when,
    xxhash64,
)

from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import finite_or_null, is_finite
from barflow.operators.features import LONG_WINDOW, MOMENTUM_LAG, SHORT_WINDOW
from barflow.operators.latest import last_n_per_key, last_per_key
from barflow.operators.ordered import OrderedRows
from barflow.operators.slices import SLICE, Extent, WindowBounds, get_rows_per_slice
from barflow.schemas import BAR_KEY, SERIES_KEY
from barflow.sources.scratch import materialize

_MAX_TIMESTAMP = 2**63 - 1
_ROWS_PER_BUCKET = 30_000
_BAR_KEY = ["series_id", "time"]
_SLICE_KEY = ["series_id", SLICE]
# A row with `asks` set requests the window as of `since`; `skip` is the number of its bars already counted elsewhere.
_LOOKUP_SCHEMA = f"series_id long, {SLICE} int, time long, since long, skip long"
_SEARCH_COLUMNS = (
    *_SLICE_KEY,
    "time",
    "since",
    "until",
    "price",
    "volume",
    "asks",
    "skip",
)
_SUM_COLUMNS = ("n_bars", "short_total", "long_total", "volume_total", "earlier_price")
# Columns taken from a bar's first version. `rises` is null if the next bar's final price is not in the same slice.
_FIRST_VERSION_COLUMNS = ("since", "bar_id", "price", "rises")


def compute_point_in_time_features(bars: DataFrame) -> DataFrame:
    """Return one row per series and time with a price: `known_at`, the bar as loaded then, its features and `target`.

    Features use full windows and difference momentum, and are null if the archive held too few bars at that time. A
    missing volume counts as 0. Only the target uses the final state of the archive.
    """
    volume = coalesce(finite_or_null("volume"), lit(0.0))
    version_columns = aliased_columns(
        time="unix_micros(bar_ts)", since="unix_micros(loaded_at)", volume=volume
    )
    priced_bars = bars.where(is_finite("price")).select(
        "series_id", "bar_id", "price", *version_columns
    )
    versions = last_per_key(priced_bars, ("series_id", "time", "since"), ["bar_id"])
    return (
        _get_first_versions(versions, Extent.of(bars))
        .withColumn("bar_ts", timestamp_micros("time"))
        .selectExpr(
            *BAR_KEY,
            "timestamp_micros(since) AS known_at",
            "bar_id",
            "price",
            f"if(n_bars >= {SHORT_WINDOW}, short_total / {SHORT_WINDOW}, NULL) AS sma_5",
            f"if(n_bars = {LONG_WINDOW}, long_total / {LONG_WINDOW}, NULL) AS sma_20",
            f"if(n_bars > {MOMENTUM_LAG}, price - earlier_price, NULL) AS momentum_5",
            f"if(n_bars = {LONG_WINDOW}, volume_total / {LONG_WINDOW}, NULL) AS volume_sma_20",
            "if(rises, 1, 0) AS target",
        )
    )


def _get_first_versions(versions: DataFrame, extent: Extent) -> DataFrame:
    """Return each bar's first version, with its window sums and whether the next bar's final price is higher."""
    sliced = _with_validity_intervals(versions, SERIES_KEY, extent)
    if not sliced.slices.cuts:
        return _get_unsliced_first_versions(versions, extent)
    is_sliced = sliced.slices.in_cut_group()
    return _get_unsliced_first_versions(versions.where(~is_sliced), extent).unionByName(
        _get_sliced_first_versions(sliced.where(is_sliced))
    )


def _with_validity_intervals(
    versions: DataFrame, keys: Sequence[str], extent: Extent
) -> OrderedRows:
    """Add `until` (the end of each version's validity), `asks` (true for a bar's first version), `skip` and `rises`."""

    def build_validity_columns(window: WindowSpec) -> dict[str, Column]:
        is_superseded = lead("time").over(window) == col("time")
        valid_to = when(is_superseded, lead("since").over(window)).otherwise(
            _MAX_TIMESTAMP
        )
        return {
            "until": valid_to,
            "asks": ~lag("time").over(window).eqNullSafe(col("time")),
            "skip": expr("0L"),
        }

    ordered = OrderedRows.rolling(
        versions,
        keys,
        ["time", "since"],
        WindowBounds(1, 1),
        build_validity_columns,
        extent=extent,
    )
    final_price = f"if(until = {_MAX_TIMESTAMP}, price, NULL)"
    first_final, second_final = (
        expr(f"lead({final_price}, {n}) IGNORE NULLS").over(ordered.window)
        for n in (1, 2)
    )
    # For a superseded version, the first final price that follows still belongs to the same bar.
    price_rises = when(
        col("until") == _MAX_TIMESTAMP, first_final > col("price")
    ).otherwise(second_final > first_final)
    return ordered.with_columns(rises=price_rises)


def _get_unsliced_first_versions(versions: DataFrame, extent: Extent) -> DataFrame:
    """Return first versions for unsliced series, hashed into buckets that reach Python without another shuffle."""
    bucket = pmod(xxhash64(*SERIES_KEY), extent.n_rows // _ROWS_PER_BUCKET + 1)
    bucketed = versions.withColumn("bundle", bucket).repartition("bundle")
    unsliced_extent = Extent(
        extent.n_rows, get_rows_per_slice(versions.sparkSession, extent.n_rows)
    )
    df = _with_validity_intervals(
        bucketed, ["bundle", *SERIES_KEY], unsliced_extent
    ).rows
    return (
        _with_window_sums(df, ["bundle"])
        .where("asks")
        .select(*_BAR_KEY, *_FIRST_VERSION_COLUMNS, *_SUM_COLUMNS)
    )


def _get_sliced_first_versions(sliced: OrderedRows) -> DataFrame:
    """Return first versions for sliced series. Targets at a boundary use each slice's first and last final price."""

    def build_edge_target(window: WindowSpec) -> dict[str, Column]:
        return {
            "rises_at_edge": coalesce(
                "rises", lead("price").over(window) > col("price")
            )
        }

    is_first_or_last = (first("time").over(sliced.window) == col("time")) | isnull(
        "rises"
    )
    flagged = sliced.rows.withColumn(
        "is_edge", (col("until") == _MAX_TIMESTAMP) & is_first_or_last
    )
    df = replace(sliced, rows=_with_window_sums(flagged, _SLICE_KEY)).stored().rows

    edge_extent = Extent.of_groups_up_to(2 * (len(sliced.slices.cuts) + 1))
    edges = OrderedRows.rolling(
        df.where("is_edge"),
        SERIES_KEY,
        ["time"],
        WindowBounds(0, 1),
        build_edge_target,
        extent=edge_extent,
    )
    # Safe to broadcast: there are at most two rows per slice, and the number of slices is capped.
    labelled = _merge_partial_windows(df).join(
        broadcast(edges.to_frame().select(*_BAR_KEY, "rises_at_edge")), _BAR_KEY, "left"
    )
    return labelled.withColumn("rises", coalesce("rises", "rises_at_edge")).drop(
        "rises_at_edge"
    )


def _merge_partial_windows(df: DataFrame) -> DataFrame:
    """Return the first versions in materialized slices, adding the partial window sums from earlier slices."""
    first_versions = df.where("asks")
    complete = first_versions.where(f"n_bars = {LONG_WINDOW}")
    incomplete = first_versions.where(f"n_bars < {LONG_WINDOW}")
    route_lookups = partial(_route_window_lookups, _get_earliest_bar_validity(df))
    short_windows = incomplete.select(*_SLICE_KEY, "time", "since", "n_bars")
    lookups = materialize(
        short_windows.mapInArrow(route_lookups, f"{_LOOKUP_SCHEMA}, sender int")
    )
    # Replicate each target slice per requesting slice, to avoid skew when many slices query the same one.
    slice_pairs = lookups.select(*_SLICE_KEY, "sender").distinct()
    replicated = (
        df.select(*_SEARCH_COLUMNS)
        .join(slice_pairs, _SLICE_KEY)
        .withColumn("asks", lit(False))
    )
    empty_interval_exprs = ("since AS until", "0D AS price", "0D AS volume")
    search_input = replicated.unionByName(
        lookups.selectExpr("*", "true AS asks", *empty_interval_exprs)
    )
    partial_sums = (
        _with_window_sums(search_input, [*_SLICE_KEY, "sender"])
        .where("asks")
        .select(*_BAR_KEY, *_SUM_COLUMNS)
    )

    grouped = incomplete.unionByName(partial_sums, allowMissingColumns=True).groupBy(
        *_BAR_KEY
    )
    merged = grouped.agg(
        *(F.max(n).alias(n) for n in _FIRST_VERSION_COLUMNS),
        *(F.sum(n).alias(n) for n in _SUM_COLUMNS),
    )
    return complete.select(merged.columns).union(merged)


def _with_window_sums(df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Apply `_sum_windows` to each group. Groups must consist of whole slices."""
    schema = ", ".join(
        [df.schema.toDDL(), *(f"{name} double" for name in _SUM_COLUMNS)]
    )
    return df.groupBy(*group_keys).applyInArrow(_sum_windows, schema)


def _get_earliest_bar_validity(df: DataFrame) -> pa.Table:
    """Collect the validity intervals of the earliest-loaded bars in each slice.

    These are enough to determine whether a slice can fill a window as of a given time, since only its last bar can
    expire within the slice. The number of slices is capped, which bounds the size of the result.
    """
    bars = df.groupBy(*_SLICE_KEY, "time").agg(
        *aliased_columns(since="min(since)", until="max(until)", age="~min(since)")
    )
    earliest = last_n_per_key(bars, _SLICE_KEY, ["age"], LONG_WINDOW + 1).toArrow()
    return earliest.sort_by([(name, "ascending") for name in _SLICE_KEY])


def _route_window_lookups(
    earliest: pa.Table, short_windows: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each incomplete window, yield a lookup row for every earlier slice that holds some of its missing bars."""
    series_ids, slice_ids = (earliest[name].to_numpy() for name in _SLICE_KEY)
    slice_starts, row_to_slice = _find_runs(series_ids, slice_ids)
    valid_from, valid_to = np.full(
        (2, len(slice_starts), LONG_WINDOW + 1), _MAX_TIMESTAMP
    )
    cells = row_to_slice, np.arange(len(series_ids)) - slice_starts[row_to_slice]
    valid_from[cells], valid_to[cells] = earliest["since"], earliest["until"]
    index_by_key = {
        key: index
        for index, key in enumerate(
            zip(series_ids[slice_starts], slice_ids[slice_starts], strict=True)
        )
    }
    search = _BackwardSearch(valid_from.min(axis=1))

    for batch in short_windows:
        as_of_times = batch["since"].to_numpy()
        bar_counts = batch["n_bars"].to_numpy().astype(np.int64)
        cursors = np.array(
            [
                index_by_key[key]
                for key in zip(
                    *(batch[name].to_numpy() for name in _SLICE_KEY), strict=True
                )
            ]
        )
        lower_bounds = np.searchsorted(series_ids[slice_starts], batch["series_id"])
        active = np.arange(len(batch))
        while len(
            active := search.step(
                cursors,
                active[bar_counts[active] < LONG_WINDOW],
                as_of_times,
                lower_bounds,
            )
        ):
            as_of = as_of_times[active, None]
            n_valid = np.sum(
                (valid_from[cursors[active]] <= as_of)
                & (as_of < valid_to[cursors[active]]),
                axis=1,
            )
            matched = active[n_valid > 0]
            requests = batch.take(matched)
            lookup_columns = [
                requests["series_id"],
                slice_ids[slice_starts[cursors[matched]]],
                requests["time"],
                requests["since"],
                bar_counts[matched],
            ]
            yield pa.record_batch(
                [*lookup_columns, requests[SLICE]],
                [*_SLICE_KEY, "time", "since", "skip", "sender"],
            )
            bar_counts[active] += n_valid


def _sum_windows(table: pa.Table) -> pa.Table:
    """For each row with `asks` set, sum the versions in its slice and window that were valid as of its `since`."""
    if any(table[name].null_count for name in (*_BAR_KEY, "since")):
        raise ValueError(
            "a bar that has a price needs a series_id, a bar_ts and a loaded_at"
        )
    table = table.sort_by(
        [(name, "ascending") for name in (*_SLICE_KEY, "time", "since")]
    )
    columns = {name: table[name].to_numpy() for name in _SEARCH_COLUMNS}
    slice_starts, row_to_slice = _find_runs(columns["series_id"], columns[SLICE])
    bar_starts, row_to_bar = _find_runs(row_to_slice, columns["time"])
    search = _BackwardSearch(
        np.where(columns["since"] < columns["until"], columns["since"], _MAX_TIMESTAMP)[
            bar_starts
        ]
    )
    load_ranks = np.unique(columns["since"], return_inverse=True)[1]
    version_keys = row_to_bar * len(table) + load_ranks

    lookup_rows = np.flatnonzero(columns["asks"])
    cursors = row_to_bar[lookup_rows] + 1
    lower_bounds = row_to_bar[slice_starts[row_to_slice[lookup_rows]]]
    as_of_times = columns["since"][lookup_rows]
    bar_counts = columns["skip"][lookup_rows]
    sums = np.zeros((len(_SUM_COLUMNS), len(table)))
    active = np.arange(len(lookup_rows))
    while len(
        active := search.step(
            cursors, active[bar_counts[active] < LONG_WINDOW], as_of_times, lower_bounds
        )
    ):
        version_rows = (
            np.searchsorted(
                version_keys,
                cursors[active] * len(table) + load_ranks[lookup_rows[active]],
                "right",
            )
            - 1
        )
        is_valid = as_of_times[active] < columns["until"][version_rows]
        matched = active[is_valid]
        price = columns["price"][version_rows[is_valid]]
        volume = columns["volume"][version_rows[is_valid]]
        in_short_window = bar_counts[matched] < SHORT_WINDOW
        is_momentum_lag = bar_counts[matched] == MOMENTUM_LAG
        sums[:, lookup_rows[matched]] += (
            np.ones(len(matched)),
            price * in_short_window,
            price,
            volume,
            price * is_momentum_lag,
        )
        bar_counts[matched] += 1
    return pa.table([*table.columns, *sums], [*table.column_names, *_SUM_COLUMNS])


def _find_runs(
    outer_keys: np.ndarray, inner_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal key pairs, and the run index of each row."""
    is_start = np.append(
        True, (outer_keys[1:] != outer_keys[:-1]) | (inner_keys[1:] != inner_keys[:-1])
    )
    return np.flatnonzero(is_start), np.cumsum(is_start) - 1


class _BackwardSearch:
    """A segment tree of minima for finding the nearest earlier index whose value is at most a given limit."""

    def __init__(self, values: np.ndarray) -> None:
        levels = [values]
        while len(levels[-1]) > 1:
            levels.append(
                np.minimum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2))
            )
        self._minima = np.concatenate(levels)
        self._level_starts = np.cumsum([0, *map(len, levels[:-1])])

    def step(
        self,
        cursors: np.ndarray,
        active: np.ndarray,
        limits: np.ndarray,
        lower_bounds: np.ndarray,
    ) -> np.ndarray:
        """Move the active cursors back to their next match, in place, and return the indices of those still in bounds."""
        cursors[active] -= 1
        pending = active
        levels = np.zeros(len(cursors), np.int64)
        while len(
            pending := pending[
                (cursors[pending] >= lower_bounds[pending]) & (levels[pending] >= 0)
            ]
        ):
            level = levels[pending]
            blocks = cursors[pending] >> level
            can_skip = (
                self._minima[self._level_starts[level] + blocks] > limits[pending]
            )
            cursors[pending[can_skip]] = (blocks << level)[can_skip] - 1
            levels[pending] += np.where(can_skip, 1, -1)
        return active[cursors[active] >= lower_bounds[active]]
