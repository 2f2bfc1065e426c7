"""Exponential moving averages (EMAs), whose recurrence cannot be expressed as a window frame."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, desc, isnotnull, lit, when

from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import finite_or_null
from barflow.operators.features import LONG_WINDOW, SHORT_WINDOW
from barflow.operators.ordered import OrderedRows
from barflow.operators.slices import SLICE
from barflow.schemas import BAR_ORDER, SERIES_KEY


def exponential_averages(
    bars: DataFrame, spans: Sequence[int] = (SHORT_WINDOW, LONG_WINDOW)
) -> DataFrame:
    """Compute `ema_<span>` of the price for every bar, with alpha = 2 / (span + 1).

    A bar without a price leaves the EMA unchanged. Tasks stream through their sorted rows one Arrow batch at a time.
    Each slice of a long series is seeded with the exact EMA at the end of the preceding slices.
    """
    alphas = {f"ema_{span}": 2 / (span + 1) for span in spans}
    ordered = OrderedRows.of(
        bars.select(
            "bar_id", "series_id", "bar_ts", finite_or_null("price").alias("price")
        ),
        SERIES_KEY,
        BAR_ORDER,
    )
    if ordered.slices.cuts:
        seeded = ordered.with_slice_values(_compute_slice_seeds(ordered, alphas))
    else:
        seeded = ordered.with_columns(**dict.fromkeys(alphas, lit(None).cast("double")))
    partition_keys = ordered.partition

    def compute_emas(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last_key, last_emas = None, {}
        for batch in batches:
            keys = batch[partition_keys].to_numpy()
            run_starts = np.flatnonzero(
                np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]
            )
            for name, alpha in alphas.items():
                seeds = batch[name].to_numpy()[run_starts]
                if np.array_equal(keys[0], last_key):
                    seeds[0] = last_emas[name]
                batch[name] = _smooth_runs(
                    batch["price"].to_numpy(), run_starts, seeds, alpha
                )
                last_emas[name] = batch[name].iat[-1]
            last_key = keys[-1]
            yield batch[["bar_id", "series_id", *alphas]]

    sorted_bars = (
        seeded.rows.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, *BAR_ORDER)
        .drop("bar_ts")
    )
    return sorted_bars.mapInPandas(
        compute_emas, "bar_id bigint, series_id bigint, " + _double_columns_ddl(alphas)
    )


def _smooth_runs(
    prices: np.ndarray, run_starts: np.ndarray, seeds: np.ndarray, alpha: float
) -> np.ndarray:
    """Compute the EMA of each run of prices from its own seed, or from the run's first price if the seed is NaN."""
    seed_indices = run_starts + np.arange(len(run_starts))
    values = pd.Series(np.insert(prices, run_starts, seeds))
    run_ids = np.searchsorted(seed_indices, np.arange(len(values)), side="right")
    smoothed = (
        values.groupby(run_ids).ewm(alpha=alpha, adjust=False, ignore_na=True).mean()
    )
    return np.delete(smoothed.to_numpy(), seed_indices)


def _compute_slice_seeds(ordered: OrderedRows, alphas: dict[str, float]) -> DataFrame:
    """Compute the EMAs immediately before each slice of the sliced series.

    A slice with n prices maps an incoming EMA e to e * (1 - alpha)^n plus a weighted sum of its own prices,
    so two numbers per slice are enough to carry the recurrence from slice to slice.
    """
    descending_window = Window.partitionBy(*ordered.partition).orderBy(
        *map(desc, BAR_ORDER)
    )
    n_later_prices = count("price").over(
        descending_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    weighted_sums = {
        name: f"sum({alpha!r}D * pow({1 - alpha!r}D, age) * price)"
        for name, alpha in alphas.items()
    }
    summaries = (
        ordered.rows.where(ordered.slices.in_cut_group())
        .withColumn("age", when(isnotnull("price"), n_later_prices))
        .groupBy(*ordered.partition)
        .agg(
            *aliased_columns(
                n_prices="count(price)",
                first_price="max_by(price, age)",
                **weighted_sums,
            )
        )
    )

    def propagate_seeds(slices: pd.DataFrame) -> pd.DataFrame:
        slices = slices.sort_values(SLICE)
        for name, alpha in alphas.items():
            ema, seeds = np.nan, []
            for n_prices, first_price, weighted_sum in zip(
                slices["n_prices"], slices["first_price"], slices[name]
            ):
                seeds.append(ema)
                if n_prices:
                    ema = (first_price if np.isnan(ema) else ema) * (
                        1 - alpha
                    ) ** n_prices + weighted_sum
            slices[name] = seeds
        return slices[["series_id", SLICE, *alphas]]

    return summaries.groupBy("series_id").applyInPandas(
        propagate_seeds,
        f"series_id bigint, {SLICE} int, " + _double_columns_ddl(alphas),
    )


def _double_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in names)
