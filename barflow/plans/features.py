"""Plans that compute and profile features and labels."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import feature_table
from barflow.operators.features import (
    FEATURES,
    SERVING_CONFIG,
    TRAINING_CONFIG,
    momentum_sql,
    compute_rolling_features,
    with_features,
)
from barflow.reports import features
from barflow.schemas import TICK_ORDER
from barflow.sources.scratch import new_scratch_path
from barflow.sources.tables import read_table

REFRESH_SINCE = dt.date(2024, 3, 1)


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the labelled training table."""
    bars = read_table(spark, data_dir, "price_bars")
    return feature_table.write_training_table(
        bars, new_scratch_path(spark, "training-table")
    )


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a point-in-time training table, where a bar's features exclude bars and corrections loaded after it."""
    bars = read_table(spark, data_dir, "price_bars")
    return feature_table.write_point_in_time_table(
        bars, new_scratch_path(spark, "point-in-time")
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute serving features for every bar and flag imputed momentum values."""
    serving_df = with_features(
        read_table(spark, data_dir, "price_bars"), SERVING_CONFIG
    )
    momentum_filled_expr = (
        f"{momentum_sql(SERVING_CONFIG.momentum)} IS NULL AS momentum_filled"
    )
    return serving_df.selectExpr(
        "bar_id", "series_id", "bar_ts", "price", *FEATURES, momentum_filled_expr
    )


def long_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row numbers, features and targets for the index ticks as a single series."""
    ticks = read_table(spark, data_dir, "index_ticks")
    features_df = (
        compute_rolling_features(ticks, TRAINING_CONFIG, keys=(), order=TICK_ORDER)
        .numbered("row_no", counted_in=ticks)
        .to_frame()
    )
    return features_df.selectExpr(
        "tick_id",
        "row_no",
        *FEATURES,
        f"{momentum_sql('ratio')} AS momentum_ratio",
        "target",
    )


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows to upsert into a feature table built before `REFRESH_SINCE`."""
    bars = read_table(spark, data_dir, "price_bars")
    return feature_table.refresh(
        bars, new_scratch_path(spark, "features"), REFRESH_SINCE
    )


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew for features computed on the same bars."""
    return features.compute_serving_skew(read_table(spark, data_dir, "price_bars"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and target correlation for each training feature."""
    return features.compute_feature_profile(read_table(spark, data_dir, "price_bars"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly population stability index (PSI) against the training period."""
    return features.compute_drift(read_table(spark, data_dir, "price_bars"))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each training feature by year."""
    return features.compute_yearly_percentiles(
        read_table(spark, data_dir, "price_bars")
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance of price direction labels by year and horizon."""
    return features.compute_label_balance(read_table(spark, data_dir, "price_bars"))
