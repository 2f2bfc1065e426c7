"""Classification metrics. Inputs must have a `target` column and either `prediction` or `probability_1`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, inline, lit, row_number, struct

from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import log_loss
from barflow.operators.ordered import OrderedRows, running_sum
from barflow.sources.scratch import materialize

_CLASSES = (0, 1)
_METRIC_EXPRS = {
    "precision_score": "zeroifnull(try_divide(correct_{0}, predicted_{0}))",
    "recall_score": "zeroifnull(try_divide(correct_{0}, support_{0}))",
    "f1_score": "zeroifnull(try_divide(2 * correct_{0}, predicted_{0} + support_{0}))",
}


def classification_report(
    predictions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return precision, recall, F1 and support per observed class, plus 'accuracy', 'macro avg' and 'weighted avg'.

    Undefined scores (0/0) are reported as 0.
    """
    counts = {}
    for label in _CLASSES:
        counts[f"support_{label}"] = f"count_if(target = {label})"
        counts[f"predicted_{label}"] = f"count_if(prediction = {label})"
        counts[f"correct_{label}"] = (
            f"count_if(target = {label} AND prediction = {label})"
        )
    occurs_0, occurs_1 = (
        f"least(support_{label} + predicted_{label}, 1L)" for label in _CLASSES
    )
    # Every entry is a weighted mean of the two per-class scores. Accuracy equals support-weighted recall.
    entries_sql = f"""
        stack(5, '0',            {occurs_0}, 0L,
                 '1',            0L,         {occurs_1},
                 'accuracy',     support_0,  support_1,
                 'macro avg',    {occurs_0}, {occurs_1},
                 'weighted avg', support_0,  support_1
        ) AS (entry, weight_0, weight_1)"""
    means = {
        name: f"(weight_0 * {score.format(0)} + weight_1 * {score.format(1)}) / (weight_0 + weight_1)"
        for name, score in _METRIC_EXPRS.items()
    }
    scores = {
        name: f"if(entry = 'accuracy', {means['recall_score']}, {mean})"
        for name, mean in means.items()
    }
    support = "if(weight_0 > 0, support_0, 0) + if(weight_1 > 0, support_1, 0)"
    weighted = (
        predictions.groupBy(*keys)
        .agg(*aliased_columns(**counts))
        .selectExpr("*", entries_sql)
        .where("weight_0 + weight_1 > 0")
    )
    return weighted.select(*keys, "entry", *aliased_columns(**scores, support=support))


def build_metric_aggregates(log_odds: str) -> list[Column]:
    """Build aggregates that evaluate a log-odds column: counts, `accuracy` and mean `log_loss`."""
    is_correct = f"int({log_odds} > 0) = target"
    return aliased_columns(
        n_rows="count(*)",
        n_predicted_up=f"count_if({log_odds} > 0)",
        n_correct=f"count_if({is_correct})",
        accuracy=f"try_divide(count_if({is_correct}), count({log_odds}))",
        log_loss=avg(log_loss(log_odds)),
    )


def compare_candidates(
    df: DataFrame, log_odds: Mapping[int | str, Column]
) -> DataFrame:
    """Evaluate all candidates' log-odds in one pass, returning a row of `build_metric_aggregates` per `contender`."""
    col_names = {
        candidate: f"_log_odds_{index}" for index, candidate in enumerate(log_odds)
    }
    metrics = [
        struct(lit(candidate).alias("contender"), *build_metric_aggregates(name))
        for candidate, name in col_names.items()
    ]
    scored = df.withColumns(
        {col_names[candidate]: column for candidate, column in log_odds.items()}
    )
    return scored.agg(array(*metrics).alias("figures")).select(inline("figures"))


def calibration_bins(
    predictions: DataFrame, keys: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Return the observed positive rate and Brier score for each bin of predicted probability."""
    bin_no = aliased_columns(
        bin_no=f"int(least(floor({n_bins} * probability_1), {n_bins - 1}))"
    )
    return predictions.groupBy(*keys, *bin_no).agg(
        *aliased_columns(
            n_predictions="count(*)",
            mean_probability="avg(probability_1)",
            rise_rate="avg(target)",
            brier="avg((probability_1 - target) * (probability_1 - target))",
        )
    )


def roc_auc(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute exact ROC AUC: the fraction of (positive, negative) pairs ranked correctly, counting ties as half.

    Avoids a cross join by using the cumulative count of negatives below each distinct probability.
    """
    class_counts = materialize(
        predictions.groupBy(*keys, "probability_1").agg(
            *aliased_columns(up="count_if(target = 1)", not_up="count_if(target = 0)")
        )
    )
    cumulative = (
        OrderedRows.of(class_counts, keys, ("probability_1",))
        .running(not_up_so_far=running_sum("not_up"))
        .to_frame()
    )
    return cumulative.groupBy(*keys).agg(
        *aliased_columns(
            n_up="sum(up)",
            n_not_up="sum(not_up)",
            auc="try_divide(sum(up * (not_up_so_far - not_up / 2)), double(sum(up)) * sum(not_up))",
        )
    )


def threshold_sweep(predictions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return confusion counts and accuracy at each whole-percent threshold, flagging the most accurate as `best`.

    A prediction is positive if its probability exceeds the threshold. Each row is counted once, at the lowest
    threshold that classifies it as negative. Cumulative sums over those 101 bins give the confusion matrices.
    """
    nearest_pct = "int(rint(100 * probability_1))"
    class_counts = predictions.groupBy(
        *keys,
        *aliased_columns(
            threshold_pct=f"{nearest_pct} + int(probability_1 > {nearest_pct} / 100D)"
        ),
    ).agg(
        *aliased_columns(
            tally="struct(count_if(target = 1) AS up, count_if(target = 0) AS not_up)"
        )
    )
    thresholds = (
        class_counts.groupBy(*keys)
        .agg(
            *aliased_columns(
                n_up="sum(tally.up)",
                n_not_up="sum(tally.not_up)",
                tallies="map_from_entries(collect_list(struct(threshold_pct, tally)))",
            )
        )
        .selectExpr("*", "explode(sequence(0, 100)) AS threshold_pct")
        .selectExpr(
            "* EXCEPT (tallies)", "try_element_at(tallies, threshold_pct) AS tally"
        )
    )
    threshold_window = Window.partitionBy(*keys).orderBy("threshold_pct")
    negative_counts = {
        "fn": F.sum("tally.up").over(threshold_window),
        "tn": F.sum("tally.not_up").over(threshold_window),
    }
    confusion = (
        thresholds.withColumns(negative_counts)
        .fillna(0, list(negative_counts))
        .selectExpr(
            *keys, "threshold_pct", "n_up - fn AS tp", "n_not_up - tn AS fp", "fn", "tn"
        )
    )
    rank_window = Window.partitionBy(*keys).orderBy(
        expr("tp + tn").desc(), "threshold_pct"
    )
    return confusion.select(
        "*",
        *aliased_columns(
            accuracy="(tp + tn) / (tp + fp + fn + tn)",
            best=row_number().over(rank_window) == 1,
        ),
    )
