"""Test features and targets on short series against hand-computed values."""

import math

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from barflow.operators.features import (
    FEATURES,
    RATIO_TRAINING_CONFIG,
    SERVING_CONFIG,
    TRAINING_CONFIG,
    build_labelled_rows,
    with_features,
)
from barflow.schemas import TABLES
from barflow.sources.tables import create_summary_df
from tests.comparing import as_pandas
from tests.odd_tables import DAY, FIRST_DAY


def make_price_bars(
    spark, prices: list[float | None], volume: float | None = 10.0
) -> DataFrame:
    bars = [
        (day, 1, FIRST_DAY + day * DAY, price, 1, 1, 1, volume, 0, FIRST_DAY)
        for day, price in enumerate(prices)
    ]
    return create_summary_df(spark, bars, TABLES["price_bars"])


def index_by_bar_id(df: DataFrame) -> pd.DataFrame:
    return as_pandas(df, "bar_id")


def test_labelled_rows_exclude_nineteen_warmup_bars(spark):
    result = index_by_bar_id(
        build_labelled_rows(make_price_bars(spark, list(range(1, 23))))
    )
    assert result.index.tolist() == [19, 20, 21]
    assert result.loc[19, list(FEATURES)].tolist() == [18, 10.5, 5, 10]
    assert result["target"].tolist() == [1, 1, 0]


def test_known_targets_only_drops_last_bar(spark):
    assert index_by_bar_id(
        build_labelled_rows(
            make_price_bars(spark, list(range(1, 23))), known_targets_only=True
        )
    ).index.tolist() == [19, 20]


@pytest.mark.parametrize("hole", [None, math.nan, math.inf])
def test_missing_price_nulls_every_full_window_containing_it(spark, hole):
    result = index_by_bar_id(
        with_features(
            make_price_bars(spark, [1, 2, 3, 4, 5, hole, 7, 8, 9, 10, 11]),
            TRAINING_CONFIG,
        )
    )
    assert result["sma_5"].dropna().to_dict() == {4: 3, 10: 9}
    assert result.loc[3:6, "target"].tolist() == [1, 0, 0, 1]


def test_serving_features_are_populated_from_first_bar(spark):
    result = index_by_bar_id(
        with_features(
            make_price_bars(spark, [4, None, 8, 6, 2, 5], volume=None), SERVING_CONFIG
        )
    )
    assert result["sma_5"].tolist() == [4, 4, 6, 6, 5, 5.25]
    assert result["momentum_5"].tolist() == [100] * 5 + [125]
    assert set(result["volume_sma_20"]) == {0}


def test_momentum_with_zero_denominator_is_null_in_training_and_neutral_in_serving(
    spark,
):
    bars = make_price_bars(spark, [0, 1, 1, 1, 1, 3])
    assert pd.isna(
        index_by_bar_id(with_features(bars, RATIO_TRAINING_CONFIG)).loc[5, "momentum_5"]
    )
    assert (
        index_by_bar_id(with_features(bars, SERVING_CONFIG)).loc[5, "momentum_5"] == 100
    )
