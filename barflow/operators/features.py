"""Rolling features and next-bar labels. Training, batch scoring and live scoring all use these definitions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    expr,
    lag,
    lead,
    lit,
    nanvl,
    row_number,
    when,
)

from barflow.functions.columns import ColumnOrName
from barflow.functions.numbers import finite_columns
from barflow.operators.ordered import OrderedRows, WindowColumns
from barflow.operators.slices import Extent, WindowBounds
from barflow.schemas import BAR_NUMERIC_COLUMNS, BAR_ORDER, SERIES_KEY

SHORT_WINDOW = 5
LONG_WINDOW = 20
MOMENTUM_LAG = 5
FEATURE_WINDOW_BOUNDS = WindowBounds(before=LONG_WINDOW - 1, after=1)

# Feature columns in model order, mapped to the names used in saved models.
MODEL_FEATURE_NAMES = {
    "sma_5": "SMA_5",
    "sma_20": "SMA_20",
    "momentum_5": "Momentum_5",
    "volume_sma_20": "Volume_SMA_20",
}
FEATURES = tuple(MODEL_FEATURE_NAMES)
FEATURES_DDL = ", ".join(f"{name} double" for name in FEATURES)

Momentum = Literal["difference", "ratio"]

# Maps each momentum type to its SQL expression and neutral value (no price change).
_MOMENTUM_DEFINITIONS = {
    "difference": ("price - earlier_price", 0),
    "ratio": ("try_divide(100 * price, earlier_price)", 100),
}


@dataclass(frozen=True)
class FeatureConfig:
    """Settings for feature computation.

    With `full_windows`, a feature is null unless all of its inputs are present, as required for training. Otherwise,
    averages use the available values, missing volume defaults to 0 and missing momentum to its neutral value, so
    every bar with a price can be scored.
    """

    full_windows: bool
    momentum: Momentum

    @property
    def is_usable(self) -> str:
        """SQL predicate requiring all numeric columns and features with `full_windows`, and only a price otherwise."""
        if not self.full_windows:
            return "price IS NOT NULL"
        return f"has_all_numbers AND {_all_not_null_sql(FEATURES)}"


TRAINING_CONFIG = FeatureConfig(full_windows=True, momentum="difference")
RATIO_TRAINING_CONFIG = FeatureConfig(full_windows=True, momentum="ratio")
SERVING_CONFIG = FeatureConfig(full_windows=False, momentum="ratio")


def moving_average(
    column: ColumnOrName, n_rows: int, window: WindowSpec, *, full: bool
) -> Column:
    """Return the mean of the last `n_rows` rows. If `full`, return null unless there are `n_rows` non-null values."""
    frame = window.rowsBetween(1 - n_rows, 0)
    if not full:
        return avg(column).over(frame)
    # Spark recomputes a sliding frame for every row. Propagating nulls through the sum as NaN avoids a separate count.
    total = F.sum(coalesce(column, lit(math.nan))).over(frame)
    return when(row_number().over(window) >= n_rows, nanvl(total / n_rows, lit(None)))


def build_moving_averages(
    window: WindowSpec, config: FeatureConfig
) -> dict[str, Column]:
    """Build the three moving-average feature columns."""
    full = config.full_windows
    volume = "volume" if full else expr("coalesce(volume, 0)")
    return {
        "sma_5": moving_average("price", SHORT_WINDOW, window, full=full),
        "sma_20": moving_average("price", LONG_WINDOW, window, full=full),
        "volume_sma_20": moving_average(volume, LONG_WINDOW, window, full=full),
    }


def momentum_sql(kind: Momentum, *, filled: bool = False) -> str:
    """Return SQL for momentum from `earlier_price` to `price`. Undefined values are null, or neutral if `filled`."""
    expression, _ = _MOMENTUM_DEFINITIONS[kind]
    return (
        f"coalesce({expression}, {get_neutral_momentum(kind)})"
        if filled
        else expression
    )


def get_neutral_momentum(kind: Momentum) -> int:
    """Return the momentum value for an unchanged price."""
    return _MOMENTUM_DEFINITIONS[kind][1]


def compute_rolling_features(
    bars: DataFrame,
    config: FeatureConfig,
    *,
    keys: Sequence[str] = SERIES_KEY,
    order: Sequence[str] = BAR_ORDER,
    also: WindowColumns | None = None,
    extent: Extent | None = None,
) -> OrderedRows:
    """Add the four features, `earlier_price`, `next_price`, `target` and `has_all_numbers`, keeping every row.

    NaN and infinite values are first replaced with null. `target` is 1 if the next bar's price is higher and 0
    otherwise, including for the last bar of a series. If `keys` is empty, all rows form one series. `also` adds extra
    window columns, which must stay within `FEATURE_WINDOW_BOUNDS`. The result remains partitioned by slice, so
    subsequent ordered operations need no shuffle.
    """

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            **build_moving_averages(window, config),
            "earlier_price": lag("price", MOMENTUM_LAG).over(window),
            "next_price": lead("price").over(window),
            **(also(window) if also else {}),
        }

    # Compute the flag before the shuffle so that columns used only for null checks can be pruned.
    numeric_cols = [name for name in BAR_NUMERIC_COLUMNS if name in bars.columns]
    cleaned_df = bars.withColumns(finite_columns(numeric_cols)).selectExpr(
        "*", f"{_all_not_null_sql(numeric_cols)} AS has_all_numbers"
    )
    return OrderedRows.rolling(
        cleaned_df,
        keys,
        order,
        FEATURE_WINDOW_BOUNDS,
        build_window_columns,
        extent=extent,
    ).with_columns(
        momentum_5=expr(momentum_sql(config.momentum, filled=not config.full_windows)),
        target=expr("if(next_price > price, 1, 0)"),
    )


def with_features(bars: DataFrame, config: FeatureConfig, **options: Any) -> DataFrame:
    """Return the result of `compute_rolling_features` as a plain DataFrame."""
    return compute_rolling_features(bars, config, **options).to_frame()


def build_labelled_rows(
    bars: DataFrame,
    config: FeatureConfig = TRAINING_CONFIG,
    *,
    known_targets_only: bool = False,
) -> DataFrame:
    """Return the bars usable for training or scoring, with their features and target.

    Excluded bars still contribute to the windows and targets of neighbouring bars. `known_targets_only` also excludes
    bars whose target is 0 only because there is no next price, such as the last bar of a series.
    """
    usable_df = with_features(bars, config).where(config.is_usable)
    if known_targets_only:
        usable_df = usable_df.where("next_price IS NOT NULL")
    return usable_df.selectExpr(
        "bar_id", "series_id", "bar_ts", "price", "earlier_price", *FEATURES, "target"
    )


def _all_not_null_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns)
