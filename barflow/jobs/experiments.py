"""Model selection experiments for the direction model. Logistic models in an experiment share each pass over the data."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, coalesce, col, lit, when

from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import log_loss, log_odds_of
from barflow.models.direction import DirectionModel
from barflow.models.logistic import FitSpec, fit_all, try_fit_all
from barflow.models.metrics import compare_candidates, build_metric_aggregates
from barflow.models.newton import FitResult
from barflow.models.store import ModelStore
from barflow.operators.features import (
    FEATURES,
    TRAINING_CONFIG,
    build_labelled_rows,
    momentum_sql,
)
from barflow.operators.splits import (
    IS_TEST,
    IS_TRAIN,
    SEED,
    with_holdout,
    with_time_blocks,
)
from barflow.schemas import BAR_ORDER
from barflow.session import temporary_settings
from barflow.sources.runs import new_run
from barflow.sources.scratch import materialize
from barflow.sources.tables import create_summary_df

C_EXPONENTS = (-8, -6, -4, -2, 0)

FEATURE_SETS = {
    "difference": FEATURES,
    "ratio": ("sma_5", "sma_20", "momentum_ratio", "volume_sma_20"),
    "no_momentum": ("sma_5", "sma_20", "volume_sma_20"),
    "no_volume": ("sma_5", "sma_20", "momentum_5"),
    "momentum_only": ("momentum_5",),
}

_EXAMPLE_COLUMNS = (*BAR_ORDER, *FEATURES, "target")
# Prices are mostly noise, so require a minimum fraction of the rows per leaf to limit overfitting.
_MIN_LEAF_SHARE = 0.005
# MLlib caches a partition as one block with per-tree bootstrap counts: about 200 bytes per row, far more than Parquet.
_FOREST_ROWS_PER_TASK = 250_000


def walk_forward(bars: DataFrame, n_folds: int = 4) -> DataFrame:
    """Run walk-forward validation over equal time blocks, testing each fold with a model fitted on all earlier blocks.

    A fold whose training data is missing a class reports row counts but null metrics.
    """
    df = with_time_blocks(
        materialize(build_labelled_rows(bars).select(*_EXAMPLE_COLUMNS)), n_folds + 1
    )
    specs = {fold: FitSpec(rows=f"block < {fold}") for fold in range(1, n_folds + 1)}
    fits = dict(zip(specs, try_fit_all(df, list(specs.values()))))

    fold_log_odds = [
        when(col("block") == fold, specs[fold].log_odds(fit))
        for fold, fit in fits.items()
        if fit
    ]
    scored_df = df.withColumn("z", coalesce(*fold_log_odds, lit(None).cast("double")))
    block_metrics = {
        row.block: row
        for row in scored_df.groupBy("block")
        .agg(*build_metric_aggregates("z"))
        .collect()
    }

    def summarize_fold(fold: int) -> tuple:
        n_train = sum(
            row.n_rows for block, row in block_metrics.items() if block < fold
        )
        metrics = block_metrics.get(fold, Row(n_rows=0, log_loss=None, accuracy=None))
        return (
            fold,
            n_train,
            metrics.n_rows,
            fits[fold] and fits[fold].log_loss,
            metrics.log_loss,
            metrics.accuracy,
        )

    return create_summary_df(
        bars.sparkSession,
        map(summarize_fold, specs),
        "fold int, n_train bigint, n_test bigint, train_log_loss double, test_log_loss double, test_accuracy double",
    )


def tune_penalty(
    bars: DataFrame, model_dir: str, c_exponents: Sequence[int] = C_EXPONENTS
) -> DataFrame:
    """Grid search over C = 10^exponent and save the model with the lowest test loss, breaking ties by smaller C."""
    exponents = sorted(c_exponents)
    specs = [FitSpec(penalty=10.0**-exponent, rows=IS_TRAIN) for exponent in exponents]
    fits, losses = _fit_and_test(
        build_labelled_rows(bars).select(*_EXAMPLE_COLUMNS), specs
    )
    best_index = losses.index(min(losses))
    ModelStore(bars.sparkSession, model_dir).publish(
        DirectionModel.from_fit(fits[best_index], TRAINING_CONFIG.momentum)
    )
    return create_summary_df(
        bars.sparkSession,
        [
            (
                exponent,
                fit.n_rows,
                fit.objective / fit.n_rows,
                loss,
                exponent == exponents[best_index],
            )
            for exponent, fit, loss in zip(exponents, fits, losses)
        ],
        "c_exponent int, n_train bigint, objective double, test_log_loss double, best boolean",
    )


def compare_feature_sets(bars: DataFrame) -> DataFrame:
    """Fit and evaluate each of `FEATURE_SETS` on the same rows: those where both momentum variants are defined."""
    eligible_df = build_labelled_rows(bars).where("earlier_price <> 0")
    specs = [FitSpec(features, rows=IS_TRAIN) for features in FEATURE_SETS.values()]
    fits, losses = _fit_and_test(
        eligible_df.select(
            *_EXAMPLE_COLUMNS, *aliased_columns(momentum_ratio=momentum_sql("ratio"))
        ),
        specs,
    )
    return create_summary_df(
        bars.sparkSession,
        [
            (name, fit.n_rows, fit.objective / fit.n_rows, loss)
            for name, fit, loss in zip(FEATURE_SETS, fits, losses)
        ],
        "recipe string, n_train bigint, objective double, test_log_loss double",
    )


def compare_with_random_forest(
    bars: DataFrame, forest_dir: str, n_trees: int = 20, max_depth: int = 5
) -> DataFrame:
    """Compare a random forest, the logistic model and a baseline that always predicts the base rate.

    All three use the same dataset and chronological split. The forest is saved as an MLlib pipeline, which includes
    its feature list, and is reloaded for evaluation. `best` flags the lowest test loss, and `beats_logistic` flags a
    loss below the logistic model's.
    """
    df = with_holdout(
        materialize(
            build_labelled_rows(bars).select(*_EXAMPLE_COLUMNS),
            max_rows_per_file=_FOREST_ROWS_PER_TASK,
        )
    )
    specs = {
        "base_rate": FitSpec(features=(), rows=IS_TRAIN),
        "logistic": FitSpec(rows=IS_TRAIN),
    }
    fits = fit_all(df, list(specs.values()))

    classifier = RandomForestClassifier(
        labelCol="target",
        numTrees=n_trees,
        maxDepth=max_depth,
        minWeightFractionPerNode=_MIN_LEAF_SHARE,
        impurity="entropy",
        seed=SEED,
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest_model = _fit_forest(
        Pipeline(stages=[assembler, classifier]), df.where(IS_TRAIN), fits[0].n_rows
    )
    with new_run(bars.sparkSession, forest_dir) as run_dir:
        forest_model.save(run_dir)

    log_odds = {
        name: spec.log_odds(fit) for (name, spec), fit in zip(specs.items(), fits)
    }
    log_odds["random_forest"] = log_odds_of(vector_to_array("probability")[1])
    metrics_df = compare_candidates(
        PipelineModel.load(run_dir).transform(df.where(IS_TEST)), log_odds
    )
    results = {row.contender: row for row in metrics_df.collect()}
    best_name = min(log_odds, key=lambda name: results[name].log_loss)
    logistic_loss = results["logistic"].log_loss
    return create_summary_df(
        bars.sparkSession,
        [
            (
                name,
                fits[0].n_rows,
                row.n_rows,
                row.accuracy,
                row.log_loss,
                row.log_loss < logistic_loss,
                name == best_name,
            )
            for name, row in sorted(results.items())
        ],
        "contender string, n_train bigint, n_test bigint, test_accuracy double, test_log_loss double, "
        "beats_logistic boolean, best boolean",
    )


def _fit_forest(pipeline: Pipeline, rows: DataFrame, n_rows: int) -> PipelineModel:
    """Fit the pipeline on rows stored in small files, reading one file per task if partitions would be too large."""
    if n_rows <= _FOREST_ROWS_PER_TASK * rows.rdd.getNumPartitions():
        return pipeline.fit(rows)
    # Setting the file open cost to the max partition size gives each file its own partition without a shuffle.
    max_partition_bytes = rows.sparkSession.conf.get(
        "spark.sql.files.maxPartitionBytes"
    )
    with temporary_settings(
        rows.sparkSession, {"spark.sql.files.openCostInBytes": max_partition_bytes}
    ):
        return pipeline.fit(rows)


def _fit_and_test(
    labelled_df: DataFrame, specs: Sequence[FitSpec]
) -> tuple[list[FitResult], list[float]]:
    """Fit each spec on the training split, and return the fits and their mean log loss on the latest 20% of rows."""
    df = with_holdout(materialize(labelled_df))
    fits = fit_all(df, specs)
    loss_exprs = [avg(log_loss(spec.log_odds(fit))) for spec, fit in zip(specs, fits)]
    (test_losses,) = df.where(IS_TEST).agg(*loss_exprs).collect()
    return fits, list(test_losses)
