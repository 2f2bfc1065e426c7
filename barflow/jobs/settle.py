"""Jobs that resolve logged predictions against market outcomes and recalibrate their probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import log_loss, log_odds_of
from barflow.models.logistic import fit_per_group
from barflow.operators.outcomes import get_labelled_probabilities, with_outcomes
from barflow.sources.batch_table import BatchTable
from barflow.sources.scratch import materialize
from barflow.sources.tables import replace_table

_OUTCOME_SCHEMA = (
    "prediction_id bigint, deployment string, series_id bigint, next_bar_id bigint, next_price double, "
    "target int, hit boolean"
)


def resolve_outcomes(
    prediction_log: DataFrame, bars: DataFrame, table_dir: str
) -> DataFrame:
    """Upsert outcomes for new and unresolved predictions, and return the full table. Resolved rows are not updated."""
    table = BatchTable(
        prediction_log.sparkSession, table_dir, _OUTCOME_SCHEMA, ["prediction_id"]
    )
    resolved = table.read().where("next_bar_id IS NOT NULL")
    predictions = prediction_log.selectExpr(
        "prediction_id", "deployment", "series_id", "bar_ts", "price", "prediction"
    ).distinct()
    pending = predictions.join(resolved, "prediction_id", "left_anti")
    table.write(
        with_outcomes(pending, bars, logged=prediction_log).selectExpr(
            "*", "prediction = target AS hit"
        )
    )
    return table.read()


def recalibrate(
    prediction_log: DataFrame, bars: DataFrame, output_dir: str
) -> DataFrame:
    """Fit and write a logistic regression of outcomes on predicted log-odds (Platt scaling) for each deployment.

    A `slope` below 1 means the deployment was overconfident. Deployments with only one class get null coefficients.
    """
    labelled = materialize(
        get_labelled_probabilities(prediction_log, bars).select(
            "deployment", "target", log_odds_of("probability_1").alias("stated")
        )
    )
    baseline = labelled.groupBy("deployment").agg(
        *aliased_columns(
            n_predictions="count(*)", log_loss_before=avg(log_loss("stated"))
        )
    )
    calibrations = baseline.join(
        fit_per_group(labelled, "deployment", ["stated"]), "deployment", "left"
    ).selectExpr(
        "deployment",
        "n_predictions",
        "weights[0] AS slope",
        "intercept",
        "log_loss_before",
        "log_loss AS log_loss_after",
    )
    return replace_table(calibrations, output_dir)
