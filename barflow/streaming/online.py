"""Online learning: update the direction model daily from labels observed in the feed.

This is Bayesian logistic regression with a sequential Laplace approximation (Spiegelhalter and Lauritzen, 1990). The
initial model is the mean of a Gaussian prior. The log loss of each day's labels is expanded to second order around the
start-of-day weights, and the model minimizes the prior term plus all daily quadratics. The job therefore stores a few
aggregates per day instead of training rows, learns from the first label onward, and never decays old data. It needs no
learning rate, and results are independent of micro-batch boundaries.
"""

import datetime as dt
import logging
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass, field, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, when

from barflow.functions.columns import aliased_columns, nested_literal
from barflow.functions.numbers import probability
from barflow.functions.times import utc_date
from barflow.models.direction import DirectionModel, with_scores
from barflow.models.logistic import derivative_sums, build_symmetric_matrix
from barflow.models.newton import solve_scaled
from barflow.models.store import ModelStore
from barflow.operators.features import (
    MODEL_FEATURE_NAMES,
    SERVING_CONFIG,
    get_neutral_momentum,
)
from barflow.sources.tables import create_summary_df
from barflow.streaming.history import InOrderJob, compute_live_features, settling_day
from barflow.streaming.job import Batch, TableChanges

log = logging.getLogger(__name__)

# Weight of the initial model, as an equivalent number of independent labels.
PRIOR_LABEL_COUNT = 200
# Market-wide moves correlate same-day labels, so n of them have an effective sample size of n / (1 + (n - 1) * this).
SAME_DAY_CORRELATION = 0.05

# The job learns a correction to the initial model's log-odds. These inputs span the feature space but are nearly
# uncorrelated, which allows a diagonal prior.
_INPUT_COLUMNS = ("trend", "level", "move", "activity")
_N_COEFFICIENTS = len(_INPUT_COLUMNS) + 1
# Larger inputs would overflow the sums of squares.
_MAX_INPUT = 1e100
_LOG_ODDS_TOLERANCE = 1e-9


class DailyModelState(NamedTuple):
    """The model's label count and coefficient correction at the start of a day."""

    n_learned: int
    correction: np.ndarray


ModelStatesByDay = dict[dt.date, DailyModelState]


@dataclass(frozen=True)
class Lessons:
    """Training statistics summed over labelled bars.

    The loss at a correction c is approximately c'Hc / 2 - pull'c, where H is the `hessian`.
    """

    n_rows: int = 0
    n_skipped: int = 0
    pull: np.ndarray = field(default_factory=lambda: np.zeros(_N_COEFFICIENTS))
    hessian: np.ndarray = field(
        default_factory=lambda: np.zeros(_N_COEFFICIENTS * (_N_COEFFICIENTS + 1) // 2)
    )
    squares: np.ndarray = field(default_factory=lambda: np.zeros(_N_COEFFICIENTS))

    def __add__(self, other: "Lessons") -> "Lessons":
        return Lessons(
            *(
                np.add(left, right)
                for left, right in zip(astuple(self), astuple(other), strict=True)
            )
        )

    def as_one_day(self) -> "Lessons":
        """Return the statistics downweighted for the correlation between same-day labels."""
        design_effect = 1 + max(self.n_rows - 1, 0) * SAME_DAY_CORRELATION
        return replace(
            self,
            pull=np.divide(self.pull, design_effect),
            hessian=np.divide(self.hessian, design_effect),
        )

    @property
    def scale(self) -> np.ndarray:
        """The root mean square of each input, floored at 1."""
        return np.sqrt(np.maximum(np.divide(self.squares, max(self.n_rows, 1)), 1))

    def correction(self, prior_labels: float) -> np.ndarray:
        """Return the MAP estimate of the correction, with a prior as precise as `prior_labels` labels at even odds."""
        prior_precision = prior_labels / 4 * self.scale**2
        return solve_scaled(
            build_symmetric_matrix(self.hessian, _N_COEFFICIENTS)
            + np.diag(prior_precision),
            np.asarray(self.pull),
        )


class OnlineTraining(InOrderJob):
    """Scores each accepted bar with a model trained on all labels observed before the bar's arrival date.

    Training starts from the model that is current on the first run. `predictions` also holds that frozen model's
    scores, and `lessons` holds the daily training statistics, including the number of bars skipped for out-of-range
    features. After each batch, the `models` store holds a version trained on all labels so far, for other jobs to use.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model_dir: str,
        prior_labels: float = PRIOR_LABEL_COUNT,
    ) -> None:
        super().__init__(spark, output_dir)
        start_model_store = ModelStore(spark, f"{output_dir}/start_model")
        self.start_model = (
            start_model_store.find_current()
            or start_model_store.publish(ModelStore(spark, model_dir).current())
        )
        self.prior_labels = prior_labels
        self.models = ModelStore(spark, f"{output_dir}/models")
        self.lessons = self.table(
            "lessons",
            "day date, n_rows bigint, n_skipped bigint, "
            "pull array<double>, hessian array<double>, squares array<double>",
            ["day"],
        )
        self.output = self.table(
            "predictions",
            "message_id bigint, series_id bigint, bar_ts timestamp, price double, n_learned bigint, prediction int, "
            "probability_1 double, frozen_probability_1 double",
        )

    def on_accepted(self, bars: DataFrame, batch: Batch) -> TableChanges:
        features = batch.keep(self._with_inputs(bars, batch))
        # Only one row per calendar day is collected, here and in each pass below.
        stored_stats = {
            day: Lessons(*sums)
            for day, *sums in self.lessons.read(before=batch.number).collect()
        }
        (days,) = features.selectExpr("collect_set(arrival_day)").first()
        model_states, total_stats = self._go_through(stored_stats, days)

        # Each day's statistics depend on its start-of-day weights, which depend on earlier days. Instead of one pass per
        # day, aggregate all days together and iterate until the weights converge. Each pass finalizes at least one day.
        updated_stats = {}
        for _ in days:
            updated_stats = {
                day: stored_stats.get(day, Lessons()) + stats
                for day, stats in _aggregate_daily_training_stats(
                    features, model_states
                )
            }
            previous_states, (model_states, total_stats) = (
                model_states,
                self._go_through(stored_stats | updated_stats, days),
            )
            deltas = (
                np.abs(model_states[day].correction - previous_states[day].correction)
                @ total_stats.scale
                for day in days
            )
            if max(deltas) < _LOG_ODDS_TOLERANCE:
                break
        self.models.publish(self._corrected(total_stats.correction(self.prior_labels)))
        log.info(
            "batch %d: learnt from %d labels so far, skipped %d",
            batch.number,
            total_stats.n_rows,
            total_stats.n_skipped,
        )

        rows = [
            (day, *(value.tolist() for value in astuple(stats)))
            for day, stats in updated_stats.items()
        ]
        return {
            self.lessons: create_summary_df(
                self.spark, rows, self.lessons.schema
            ).coalesce(1),
            self.output: _score(features.where("is_new"), model_states),
        }

    def _go_through(
        self, daily_stats: dict[dt.date, Lessons], days: Sequence[dt.date]
    ) -> tuple[ModelStatesByDay, Lessons]:
        """Accumulate statistics in date order, returning the start-of-day model states for `days` and the totals."""
        model_states, total_stats = {}, Lessons()
        for day in sorted({*days, *daily_stats}):
            if day in days:
                model_states[day] = DailyModelState(
                    int(total_stats.n_rows), total_stats.correction(self.prior_labels)
                )
            total_stats += daily_stats.get(day, Lessons()).as_one_day()
        return model_states, total_stats

    def _with_inputs(self, bars: DataFrame, batch: Batch) -> DataFrame:
        momentum = self.start_model.momentum
        features = compute_live_features(
            bars, batch, replace(SERVING_CONFIG, momentum=momentum), also=settling_day
        )
        input_columns = aliased_columns(
            trend="sma_5 - sma_20",
            level="sma_20",
            move=f"momentum_5 - {get_neutral_momentum(momentum)}",
            activity="volume_sma_20",
        )
        in_range_sql = " AND ".join(
            f"abs({name}) < {_MAX_INPUT}" for name in _INPUT_COLUMNS
        )
        extra_columns = aliased_columns(
            is_sane=in_range_sql,
            frozen=self.start_model.log_odds(),
            arrival_day=utc_date("received_at"),
        )
        return features.select("*", *input_columns).select("*", *extra_columns)

    def _corrected(self, correction: np.ndarray) -> DirectionModel:
        """Return the initial model with the correction applied to its coefficients."""
        bias, trend, level, move, activity = correction
        deltas = (
            bias - move * get_neutral_momentum(self.start_model.momentum),
            trend,
            level - trend,
            move,
            activity,
        )
        intercept, *weights = np.add(self.start_model.coefficients, deltas).tolist()
        return DirectionModel(
            intercept,
            tuple(zip(MODEL_FEATURE_NAMES.values(), weights)),
            self.start_model.momentum,
        )


def _with_log_odds(
    features: DataFrame, model_states: ModelStatesByDay, day_column: str
) -> DataFrame:
    """Add the start-of-day `model` for the date in `day_column`, and its log-odds `z`."""
    models = {
        day.isoformat(): {"n_learned": n, "correction": correction.tolist()}
        for day, (n, correction) in model_states.items()
    }
    models_by_day = nested_literal(
        models, "map<string, struct<n_learned: bigint, correction: array<double>>>"
    )
    terms = "".join(
        f" + model.correction[{index}] * {name}"
        for index, name in enumerate(_INPUT_COLUMNS, start=1)
    )
    features_with_model = features.withColumn(
        "model", element_at(models_by_day, col(day_column).cast("string"))
    )
    return features_with_model.selectExpr(
        "*", f"frozen + if(is_sane, model.correction[0]{terms}, 0) AS z"
    )


def _aggregate_daily_training_stats(
    features: DataFrame, model_states: ModelStatesByDay
) -> Iterator[tuple[dt.date, Lessons]]:
    """Yield daily statistics for the batch's new labels, expanding the loss around each start-of-day correction."""
    labelled_df = _with_log_odds(
        features.where("settled_on IS NOT NULL"), model_states, "settled_on"
    )
    # Skipped bars get a null probability, which the aggregates ignore.
    labelled_df = labelled_df.withColumn(
        "chance", when(col("is_sane"), probability("z"))
    )
    squares_sql = ", ".join(
        f"sum({x} * {x}) FILTER (WHERE is_sane)" for x in ("1D", *_INPUT_COLUMNS)
    )
    aggregations = aliased_columns(
        n_rows="count(chance)",
        n_skipped="count(*) - count(chance)",
        squares=f"array({squares_sql})",
    )
    for row in (
        labelled_df.groupBy("settled_on")
        .agg(*aggregations, *derivative_sums(_INPUT_COLUMNS, "chance"))
        .collect()
    ):
        if row.n_rows:
            linear_term = (
                build_symmetric_matrix(row.hessian, _N_COEFFICIENTS)
                @ model_states[row.settled_on].correction
                - row.gradient
            )
            yield row.settled_on, Lessons(
                row.n_rows, row.n_skipped, linear_term, row.hessian, row.squares
            )
        else:
            yield row.settled_on, Lessons(n_skipped=row.n_skipped)


def _score(features: DataFrame, model_states: ModelStatesByDay) -> DataFrame:
    """Score each bar with the start-of-day model for its arrival date."""
    scored_df = with_scores(
        _with_log_odds(features, model_states, "arrival_day"), col("z")
    )
    return scored_df.select(
        "*",
        *aliased_columns(
            n_learned="model.n_learned", frozen_probability_1=probability("frozen")
        ),
    )
