"""Plans that fit models."""

from pyspark.sql import DataFrame, SparkSession

from barflow.functions.times import utc_date
from barflow.jobs import experiments, train
from barflow.jobs.archive import write_daily_bars
from barflow.models.store import ModelStore
from barflow.operators.features import FEATURES
from barflow.sources.scratch import new_scratch_path
from barflow.sources.tables import read_table, create_summary_df, table_path


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model using a chronological split, and return each labelled bar's split and score."""
    result = train.train(
        spark, table_path(data_dir, "price_bars"), new_scratch_path(spark, "models")
    )
    return result.rows.select(
        "bar_id",
        "series_id",
        "bar_ts",
        "split",
        "target",
        "probability_1",
        "prediction",
    )


def train_index_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a direction model on market index ticks aggregated into daily bars, and return its daily scores."""
    scratch_dir = new_scratch_path(spark, "index-model")
    write_daily_bars(read_table(spark, data_dir, "index_ticks"), f"{scratch_dir}/bars")
    daily_scores = train.train(
        spark, f"{scratch_dir}/bars", f"{scratch_dir}/models"
    ).rows
    return daily_scores.select(
        utc_date("bar_ts").alias("bar_date"),
        "price",
        "split",
        "target",
        "probability_1",
        "prediction",
    )


def train_fallback_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fallback model using a random split, and return each labelled bar's split and score."""
    result = train.train_fallback(read_table(spark, data_dir, "price_bars"))
    return result.rows.select(
        "bar_id",
        "series_id",
        "momentum_5",
        "target",
        "split",
        "probability_1",
        "prediction",
    )


def fit_direction_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all labelled bars and return its weights."""
    fit = train.train_without_holdout(
        read_table(spark, data_dir, "price_bars"), new_scratch_path(spark, "models")
    )
    terms = [*zip(FEATURES, fit.weights), ("intercept", fit.intercept)]
    rows = [(term, weight, fit.n_rows, fit.objective) for term, weight in terms]
    return create_summary_df(
        spark, rows, "term string, weight double, n_rows bigint, objective double"
    )


def train_per_series_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one model per series and return its weights and test accuracy."""
    models = train.train_per_series(
        read_table(spark, data_dir, "price_bars"),
        new_scratch_path(spark, "series-models"),
    )
    return models.select(
        "series_id",
        "n_train",
        "n_test",
        "fitted",
        "weights",
        "intercept",
        "test_accuracy",
    )


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loss and accuracy from walk-forward validation with an expanding training window."""
    return experiments.walk_forward(read_table(spark, data_dir, "price_bars"))


def tune_regularization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the test loss for each regularization strength and save the best model."""
    return experiments.tune_penalty(
        read_table(spark, data_dir, "price_bars"), new_scratch_path(spark, "models")
    )


def compare_feature_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test loss across the two momentum definitions and feature ablations."""
    return experiments.compare_feature_sets(read_table(spark, data_dir, "price_bars"))


def train_nonlinear_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a random forest with logistic regression and a base-rate baseline on the latest bars."""
    return experiments.compare_with_random_forest(
        read_table(spark, data_dir, "price_bars"), new_scratch_path(spark, "forest")
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain a model and promote it if it outperforms the current one, using a copy of the model store."""
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    store.copy_from(ModelStore(spark, table_path(data_dir, "stored_models")))
    return train.retrain_and_promote(read_table(spark, data_dir, "price_bars"), store)
