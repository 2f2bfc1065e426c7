"""Label logged predictions with their observed outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros

from barflow.functions.numbers import finite_columns, is_finite
from barflow.operators.joins import join_nearest
from barflow.schemas import BAR_ORDER, SERIES_KEY

_PREDICTION_COLUMNS = ("prediction_id", "deployment", "series_id", "bar_ts", "price")


def with_outcomes(
    predictions: DataFrame, bars: DataFrame, *, logged: DataFrame
) -> DataFrame:
    """Add `next_bar_id`, `next_price` and `target` to `predictions`, a deduplicated subset of `logged`.

    The next bar is the first bar in the series with a finite price strictly after `bar_ts`, with no time limit.
    `target` is 1 if its price exceeds the logged price, 0 if not, and null if either is missing. Bars older than the
    earliest logged prediction are filtered out before the shuffle.
    """
    ((min_ts_micros,),) = logged.selectExpr("unix_micros(min(bar_ts))").collect()
    candidates = bars.where(
        (col("bar_ts") > timestamp_micros(lit(min_ts_micros))) & is_finite("price")
    )
    matched_df = join_nearest(
        predictions.withColumns(finite_columns(["price"])),
        ("bar_ts", "prediction_id"),
        candidates,
        BAR_ORDER,
        keys=SERIES_KEY,
        values=("bar_id", "price"),
        side="after",
        probes_spread_like=logged,
    )
    return matched_df.selectExpr(
        "* EXCEPT (nearest)",
        "nearest.bar_id AS next_bar_id",
        "nearest.price AS next_price",
        "int(nearest.price > price) AS target",
    )


def get_labelled_predictions(prediction_log: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the predictions with a valid class and a known outcome."""
    valid_df = prediction_log.where("prediction IN (0, 1)").selectExpr(
        *_PREDICTION_COLUMNS, "prediction"
    )
    return with_outcomes(valid_df.distinct(), bars, logged=prediction_log).where(
        "target IS NOT NULL"
    )


def get_labelled_probabilities(prediction_log: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the predictions with a valid probability and a known outcome."""
    valid_df = prediction_log.where("probability_1 BETWEEN 0 AND 1").selectExpr(
        *_PREDICTION_COLUMNS, "probability_1"
    )
    return with_outcomes(valid_df.distinct(), bars, logged=prediction_log).where(
        "target IS NOT NULL"
    )
