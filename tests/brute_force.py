"""Single-node reference implementations for results that cannot be expressed in SQL."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd

from barflow.operators.features import FEATURES
from barflow.schemas import BAR_NUMERIC_COLUMNS


def read_bars(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/price_bars.parquet")


def with_features(
    bars: pd.DataFrame, *, full: bool = True, ratio: bool = False
) -> pd.DataFrame:
    """Sort the bars by timestamp and add the feature and target columns."""
    bars = bars.replace([np.inf, -np.inf], np.nan).sort_values(
        ["bar_ts", "bar_id"], ignore_index=True
    )
    prices = bars.groupby("series_id")["price"]
    volumes = (bars["volume"] if full else bars["volume"].fillna(0)).groupby(
        bars["series_id"]
    )

    def rolling_mean(values: pd.api.typing.SeriesGroupBy, window: int) -> pd.Series:
        return values.transform(
            lambda series: series.rolling(
                window, min_periods=window if full else 1
            ).mean()
        )

    lagged_price = prices.shift(5)
    momentum_pct = 100 * bars["price"] / lagged_price.replace(0, np.nan)
    return bars.assign(
        sma_5=rolling_mean(prices, 5),
        sma_20=rolling_mean(prices, 20),
        momentum_5=(
            (momentum_pct if full else momentum_pct.fillna(100))
            if ratio
            else bars["price"] - lagged_price
        ),
        volume_sma_20=rolling_mean(volumes, 20),
        momentum_ratio=momentum_pct,
        target=(prices.shift(-1) > bars["price"]).astype(int),
    )


def build_labelled_bars(bars: pd.DataFrame, *, ratio: bool = False) -> pd.DataFrame:
    return with_features(bars, ratio=ratio).dropna(
        subset=[*BAR_NUMERIC_COLUMNS, *FEATURES], ignore_index=True
    )


def split_by_time(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    n_train = len(rows) - math.ceil(len(rows) / 5)
    return rows[:n_train], rows[n_train:]


class ReferenceLogisticRegression:
    """Minimises summed log loss plus penalty * sum(weights^2) / 2 by iteratively reweighted least squares (IRLS)."""

    def __init__(
        self,
        rows: pd.DataFrame,
        features: Sequence[str] = FEATURES,
        penalty: float = 1.0,
    ) -> None:
        self.features = list(features)
        self.penalty = penalty
        design = np.column_stack([np.ones(len(rows)), rows[self.features]])
        ridge = math.sqrt(penalty) * np.eye(design.shape[1])[1:]
        scale = np.linalg.norm(np.vstack([design, ridge]), axis=0)
        self.coefficients = np.zeros(design.shape[1])
        for _ in range(120):
            probs = self.probability(rows)
            weight = np.sqrt(np.maximum(probs * (1 - probs), 1e-12))
            residuals = np.r_[
                (rows["target"] - probs) / weight, -ridge @ self.coefficients
            ]
            step, *_ = np.linalg.lstsq(
                np.vstack([design * weight[:, None], ridge]) / scale, residuals
            )
            self.coefficients += step / scale / 2
        self.minimum = self.objective(rows)

    def log_odds(self, rows: pd.DataFrame) -> np.ndarray:
        return (
            self.coefficients[0]
            + rows[self.features].to_numpy(float) @ self.coefficients[1:]
        )

    def probability(self, rows: pd.DataFrame) -> np.ndarray:
        return (1 + np.tanh(self.log_odds(rows) / 2)) / 2

    def log_loss(self, rows: pd.DataFrame) -> float:
        log_odds = self.log_odds(rows)
        return (np.logaddexp(0, log_odds) - rows["target"] * log_odds).mean()

    def accuracy(self, rows: pd.DataFrame) -> float:
        return ((self.log_odds(rows) > 0) == rows["target"]).mean()

    def objective(self, rows: pd.DataFrame) -> float:
        return (
            self.log_loss(rows) * len(rows)
            + self.penalty * (self.coefficients[1:] ** 2).sum() / 2
        )
