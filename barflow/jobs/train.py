"""Model training jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from barflow.errors import EmptySplitError
from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import log_loss
from barflow.models.direction import DirectionModel
from barflow.models.logistic import FitSpec, fit_all, fit_per_group
from barflow.models.metrics import classification_report
from barflow.models.newton import FitResult
from barflow.models.store import ModelStore
from barflow.operators.features import (
    FEATURES,
    RATIO_TRAINING_CONFIG,
    SERVING_CONFIG,
    TRAINING_CONFIG,
    FeatureConfig,
    build_labelled_rows,
    compute_rolling_features,
)
from barflow.operators.joins import join_lookup
from barflow.operators.splits import (
    IS_TEST,
    IS_TRAIN,
    SEED,
    assign_random_split,
    with_holdout,
    with_series_holdout,
)
from barflow.schemas import SERIES_KEY
from barflow.sources.scratch import materialize
from barflow.sources.tables import read_bars, replace_table, create_summary_df

log = logging.getLogger(__name__)

_TRAIN_FIT_SPEC = FitSpec(rows=IS_TRAIN)


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, its scored training and test rows, and its classification report on the test set."""

    model: DirectionModel
    rows: DataFrame
    n_train: int
    report: dict[str, dict[str, float]]

    @property
    def n_test(self) -> int:
        return self.report["accuracy"]["support"]

    @property
    def test_accuracy(self) -> float:
        return self.report["accuracy"]["recall_score"]


def train(
    spark: SparkSession,
    input_path: str,
    model_dir: str,
    config: FeatureConfig = TRAINING_CONFIG,
    *,
    known_targets_only: bool = False,
) -> TrainingResult:
    """Fit on the earliest 80% of the labelled bars, save the model, and evaluate the saved copy on the rest."""
    labelled = build_labelled_rows(
        read_bars(spark, input_path), config, known_targets_only=known_targets_only
    )
    rows = with_holdout(materialize(labelled))
    (fit,) = fit_all(rows, [_TRAIN_FIT_SPEC])
    saved_model = ModelStore(spark, model_dir).publish(
        DirectionModel.from_fit(fit, config.momentum)
    )
    return _evaluate(saved_model, fit, rows)


def train_fallback(bars: DataFrame, seed: int = SEED) -> TrainingResult:
    """Fit a fallback model with ratio momentum on a random 80% of the bars. The model is not saved."""
    rows = materialize(build_labelled_rows(bars, RATIO_TRAINING_CONFIG)).withColumn(
        "split", assign_random_split("bar_id", seed)
    )
    (fit,) = fit_all(rows, [_TRAIN_FIT_SPEC])
    return _evaluate(
        DirectionModel.from_fit(fit, RATIO_TRAINING_CONFIG.momentum), fit, rows
    )


def train_without_holdout(bars: DataFrame, model_dir: str) -> FitResult:
    """Fit on all labelled bars, with no holdout set, and save the model."""
    (fit,) = fit_all(
        materialize(build_labelled_rows(bars).select(*FEATURES, "target")), [FitSpec()]
    )
    ModelStore(bars.sparkSession, model_dir).publish(
        DirectionModel.from_fit(fit, TRAINING_CONFIG.momentum)
    )
    return fit


def train_per_series(bars: DataFrame, output_dir: str) -> DataFrame:
    """Fit and evaluate one model per series, each on its own chronological split, and write them to one table.

    `fitted` is false for a series whose training rows do not contain both classes.
    """
    features = compute_rolling_features(bars, TRAINING_CONFIG).where(
        TRAINING_CONFIG.is_usable
    )
    rows = materialize(
        with_series_holdout(features).select(
            *SERIES_KEY, *FEATURES, "target", "series_row", "split"
        )
    )
    fits = materialize(fit_per_group(rows.where(IS_TRAIN), "series_id", FEATURES))

    # Every series has at least one test row, so the training row count can be derived from the first test row's number.
    log_odds = "intercept" + "".join(
        f" + weights[{index}] * {name}" for index, name in enumerate(FEATURES)
    )
    aggregates = aliased_columns(
        n_train="min(series_row) - 1",
        n_test="count(*)",
        test_accuracy=f"avg(int(int({log_odds} > 0) = target))",
    )
    test_metrics = (
        join_lookup(rows.where(IS_TEST), fits, SERIES_KEY, "left")
        .groupBy(*SERIES_KEY)
        .agg(*aggregates)
    )
    models = test_metrics.join(fits.drop("n_rows"), "series_id", "left")
    with_metadata = models.select(
        "*",
        *aliased_columns(fitted="weights IS NOT NULL", features=lit(list(FEATURES))),
    )
    return replace_table(with_metadata, output_dir)


def retrain_and_promote(bars: DataFrame, store: ModelStore) -> DataFrame:
    """Fit a challenger on the serving features, and publish it only if it beats the current model on the latest bars.

    Returns one row per model with its test log loss and a `chosen` flag.
    """
    current = store.current()
    rows = with_holdout(materialize(build_labelled_rows(bars, SERVING_CONFIG)))
    (fit,) = fit_all(rows, [_TRAIN_FIT_SPEC])
    challenger = DirectionModel.from_fit(fit, SERVING_CONFIG.momentum)

    losses = (avg(log_loss(model.log_odds())) for model in (current, challenger))
    ((n_test, current_loss, challenger_loss),) = (
        rows.where(IS_TEST).agg(count("*"), *losses).collect()
    )
    promoted = challenger_loss < current_loss
    if promoted:
        store.publish(challenger)
    log.info(
        "test loss %.6f against the current model's %.6f, promoted: %s",
        challenger_loss,
        current_loss,
        promoted,
    )
    return create_summary_df(
        bars.sparkSession,
        [
            ("current", n_test, current_loss, not promoted),
            ("challenger", n_test, challenger_loss, promoted),
        ],
        "contender string, n_test bigint, test_log_loss double, chosen boolean",
    )


def load_or_train(
    spark: SparkSession, model_dir: str, bars_path: str | None, fallback_dir: str
) -> DirectionModel:
    """Load the current model, or train a fallback if no model is saved and `bars_path` is given.

    The fallback is never published to the main store. It is saved in `fallback_dir` to avoid retraining on restart.
    """
    store = ModelStore(spark, model_dir)
    fallback_store = ModelStore(spark, fallback_dir)
    if bars_path is None:
        return store.current()
    if model := store.find_current() or fallback_store.find_current():
        return model
    fallback = train_fallback(read_bars(spark, bars_path))
    log.warning(
        "no model at %s: using a fallback with test accuracy %.3f",
        model_dir,
        fallback.test_accuracy,
    )
    return fallback_store.publish(fallback.model)


def _evaluate(model: DirectionModel, fit: FitResult, rows: DataFrame) -> TrainingResult:
    scored = model.score(rows)
    report_rows = sorted(classification_report(scored.where(IS_TEST)).collect())
    if not report_rows:
        raise EmptySplitError(
            f"all {fit.n_rows} labelled bars fell on the training side"
        )
    report = {
        row.entry: {name: row[name] for name in row.asDict() if name != "entry"}
        for row in report_rows
    }
    result = TrainingResult(model, scored, fit.n_rows, report)
    log.info(
        "fitted on %d rows; accuracy %.4f on %d test rows",
        result.n_train,
        result.test_accuracy,
        result.n_test,
    )
    for row in report_rows:
        log.info("%12s  precision %.4f  recall %.4f  f1 %.4f  support %d", *row)
    return result
