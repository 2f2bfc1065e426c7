"""Plans for batch scoring the archive and evaluating saved models and logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs import score, settle
from barflow.models import bootstrap, metrics
from barflow.models.store import ModelStore
from barflow.operators.outcomes import (
    get_labelled_predictions,
    get_labelled_probabilities,
)
from barflow.reports import predictions
from barflow.sources.scratch import new_scratch_path
from barflow.sources.tables import read_table, table_path


def batch_score_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every archived bar with the current model."""
    model = ModelStore(spark, table_path(data_dir, "stored_models")).current()
    return score.score_archive(
        read_table(spark, data_dir, "price_bars"),
        model,
        new_scratch_path(spark, "predictions"),
    )


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next bar's direction for each archived series with the current model."""
    model = ModelStore(spark, table_path(data_dir, "stored_models")).current()
    return score.score_latest(read_table(spark, data_dir, "price_bars"), model)


def backfill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged predictions, backfilled with the current model for archived bars that live scoring missed."""
    model = ModelStore(spark, table_path(data_dir, "stored_models")).current()
    return score.backfill(
        *_read_log_and_bars(spark, data_dir), model, new_scratch_path(spark, "history")
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and log loss of every saved model on the archive."""
    store = ModelStore(spark, table_path(data_dir, "stored_models"))
    return score.compare_versions(read_table(spark, data_dir, "price_bars"), store)


def settle_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each logged prediction to the next bar and flag whether it was correct."""
    return settle.resolve_outcomes(
        *_read_log_and_bars(spark, data_dir), new_scratch_path(spark, "outcomes")
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support for each deployment."""
    return metrics.classification_report(
        get_labelled_predictions(*_read_log_and_bars(spark, data_dir)), ["deployment"]
    )


def monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy by deployment, month and sector."""
    return predictions.compute_monthly_accuracy(
        *_read_log_and_bars(spark, data_dir), read_table(spark, data_dir, "instruments")
    )


def rolling_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling hit rate and miss streak by deployment and series."""
    return predictions.compute_hit_rates(*_read_log_and_bars(spark, data_dir))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployment's binned probabilities with the observed rate of price increases."""
    return metrics.calibration_bins(
        get_labelled_probabilities(*_read_log_and_bars(spark, data_dir)), ["deployment"]
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC for each deployment, with price increases as the positive class."""
    return metrics.roc_auc(
        get_labelled_probabilities(*_read_log_and_bars(spark, data_dir)), ["deployment"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployment's confusion matrix and accuracy at every decision threshold."""
    return metrics.threshold_sweep(
        get_labelled_probabilities(*_read_log_and_bars(spark, data_dir)), ["deployment"]
    )


def signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the returns from trading on each deployment's predictions."""
    return predictions.compute_signal_returns(*_read_log_and_bars(spark, data_dir))


def recalibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration mapping for each deployment's probabilities."""
    return settle.recalibrate(
        *_read_log_and_bars(spark, data_dir), new_scratch_path(spark, "corrections")
    )


def bootstrap_accuracy_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for each deployment's accuracy."""
    return bootstrap.accuracy_interval(
        get_labelled_predictions(*_read_log_and_bars(spark, data_dir)), "deployment"
    )


def _read_log_and_bars(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "prediction_log"), read_table(
        spark, data_dir, "price_bars"
    )
