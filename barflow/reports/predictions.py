"""Accuracy, hit rate and backtest reports for logged predictions."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import expr

from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import is_valid_price
from barflow.functions.times import utc_month
from barflow.operators.features import moving_average
from barflow.operators.instruments import with_sector
from barflow.operators.latest import last_per_key
from barflow.operators.ordered import OrderedRows, running_max, running_sum
from barflow.operators.outcomes import get_labelled_predictions, with_outcomes
from barflow.operators.slices import WindowBounds
from barflow.sources.scratch import materialize

HIT_RATE_WINDOW = 20

_DEPLOYMENT_SERIES_KEY = ("deployment", "series_id")
_PREDICTION_ORDER = ("bar_ts", "prediction_id")


def compute_monthly_accuracy(
    prediction_log: DataFrame, bars: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compute accuracy per deployment, month and sector, compared with random and majority-class baselines."""
    per_series = (
        get_labelled_predictions(prediction_log, bars)
        .groupBy(*_DEPLOYMENT_SERIES_KEY, utc_month("bar_ts").alias("month_start"))
        .agg(
            *aliased_columns(
                total="count(*)",
                correct="count_if(prediction = target)",
                up="sum(target)",
            )
        )
    )
    return (
        with_sector(per_series, instruments)
        .groupBy("deployment", "month_start", "sector")
        .agg(
            *aliased_columns(
                n_predictions="sum(total)",
                n_correct="sum(correct)",
                accuracy="sum(correct) / sum(total)",
                majority_accuracy="greatest(sum(up), sum(total - up)) / sum(total)",
                beats_chance="2 * sum(correct) > sum(total)",
            )
        )
    )


def compute_hit_rates(prediction_log: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute rolling and cumulative hit rates and the miss streak at each prediction, per deployment and series."""

    def build_rolling_hit_rate(window: WindowSpec) -> dict[str, Column]:
        return {
            "hit_rate_20": moving_average("hit", HIT_RATE_WINDOW, window, full=True)
        }

    hits = materialize(
        get_labelled_predictions(prediction_log, bars).selectExpr(
            *_DEPLOYMENT_SERIES_KEY,
            *_PREDICTION_ORDER,
            "int(prediction = target) AS hit"
        )
    )
    running_stats = (
        OrderedRows.rolling(
            hits,
            _DEPLOYMENT_SERIES_KEY,
            _PREDICTION_ORDER,
            WindowBounds(before=HIT_RATE_WINDOW - 1),
            build_rolling_hit_rate,
        )
        .numbered("n_so_far", counted_in=hits)
        .running(
            hits_so_far=running_sum("hit"), last_hit=running_max(expr("hit * n_so_far"))
        )
    )
    cumulative_metrics = aliased_columns(
        hit_rate_all="hits_so_far / n_so_far", miss_streak="n_so_far - last_hit"
    )
    return running_stats.to_frame().select(
        "prediction_id", *_DEPLOYMENT_SERIES_KEY, "hit_rate_20", *cumulative_metrics
    )


def compute_signal_returns(prediction_log: DataFrame, bars: DataFrame) -> DataFrame:
    """Backtest holding a series for one bar after each predicted rise, compared with buy-and-hold.

    Only a deployment's latest prediction per bar is used. `worst_ratio` is wealth over its peak at maximum drawdown.
    Returns are compounded by summing log returns, so running totals can carry across the slices of a long series.
    """
    predictions = prediction_log.select(
        *_DEPLOYMENT_SERIES_KEY, *_PREDICTION_ORDER, "price", "prediction"
    )
    latest_predictions = last_per_key(
        predictions, (*_DEPLOYMENT_SERIES_KEY, "bar_ts"), ["prediction_id"]
    )
    valid_predictions = latest_predictions.where(is_valid_price("price")).where(
        "prediction IN (0, 1)"
    )
    returns = materialize(
        with_outcomes(
            valid_predictions,
            bars.where(is_valid_price("price")),
            logged=prediction_log,
        )
        .dropna(subset="next_price")
        .selectExpr(
            *_DEPLOYMENT_SERIES_KEY,
            "bar_ts",
            "prediction",
            "ln(next_price / price) AS log_return"
        )
    )
    equity_curve = (
        OrderedRows.of(returns, _DEPLOYMENT_SERIES_KEY, ["bar_ts"])
        .running(log_wealth=running_sum(expr("prediction * log_return")))
        .running(log_peak=running_max("log_wealth"))
    )
    return (
        equity_curve.to_frame()
        .groupBy(*_DEPLOYMENT_SERIES_KEY)
        .agg(
            *aliased_columns(
                n_predictions="count(*)",
                n_trades="sum(prediction)",
                final_wealth="exp(sum(prediction * log_return))",
                hold_wealth="exp(sum(log_return))",
                worst_ratio="exp(min(log_wealth - greatest(log_peak, 0)))",
            )
        )
    )
