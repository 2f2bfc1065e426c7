"""Batch scoring of archived bars with saved models."""

import functools
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import finite_or_null
from barflow.functions.times import format_utc_timestamp
from barflow.models.direction import DirectionModel
from barflow.models.metrics import compare_candidates
from barflow.models.store import ModelStore
from barflow.operators.features import (
    LONG_WINDOW,
    SERVING_CONFIG,
    build_labelled_rows,
    with_features,
)
from barflow.operators.joins import join_lookup
from barflow.operators.latest import last_n_per_key, last_per_key
from barflow.operators.slices import Extent
from barflow.schemas import BAR_KEY, BAR_ORDER, SERIES_KEY
from barflow.sources.scratch import materialize
from barflow.sources.tables import replace_table, create_summary_df

# More models would need more aggregation buffer fields than Spark's whole-stage codegen supports.
MODELS_PER_PASS = 16

_SCORE_COLUMNS = ("prediction", "probability_0", "probability_1")
_COMPARISON_SCHEMA = "model_id bigint, n_bars bigint, n_predicted_up bigint, n_correct bigint, accuracy double, log_loss double"


def score_archive(bars: DataFrame, model: DirectionModel, output_dir: str) -> DataFrame:
    """Write a prediction for every bar that has a price, overwriting the previous output."""
    return replace_table(
        _predictions(build_labelled_rows(bars, SERVING_CONFIG), model), output_dir
    )


def score_latest(bars: DataFrame, model: DirectionModel) -> DataFrame:
    """Return the prediction for the latest priced bar of each series.

    A series with no prices gets its latest bar and null scores. Only bars in the feature windows are shuffled.
    """
    latest_bar = F.max(
        struct(isnotnull(finite_or_null("price")).alias("has_price"), *BAR_ORDER)
    ).alias("last")
    latest_per_series = materialize(bars.groupBy(*SERIES_KEY).agg(latest_bar))
    history = join_lookup(bars, latest_per_series, SERIES_KEY).where(
        "(bar_ts, bar_id) <= (last.bar_ts, last.bar_id)"
    )
    window_bars = last_n_per_key(history, SERIES_KEY, BAR_ORDER, LONG_WINDOW)
    features = with_features(
        window_bars, SERVING_CONFIG, extent=Extent.of_groups_up_to(LONG_WINDOW)
    )
    scored = _predictions(
        features.where("bar_id = last.bar_id AND bar_ts = last.bar_ts"), model
    )
    return scored.withColumns(
        {name: when(isnotnull("price"), col(name)) for name in _SCORE_COLUMNS}
    )


def backfill(
    prediction_log: DataFrame, bars: DataFrame, model: DirectionModel, output_dir: str
) -> DataFrame:
    """Backfill gaps in the prediction history and overwrite the output with one row per series and timestamp.

    The earliest logged prediction is kept, with `origin` 'logged'. After a series' first logged prediction, each
    archived bar that has a price but no prediction is 'backfilled' by scoring its latest priced version.
    """
    valid_log = prediction_log.dropna(subset=list(BAR_KEY)).where(
        "prediction IN (0, 1) AND probability_1 BETWEEN 0 AND 1"
    )
    start_times = materialize(
        valid_log.groupBy(*SERIES_KEY).agg(F.min("bar_ts").alias("first_call"))
    )
    features = with_features(bars, SERVING_CONFIG).where(SERVING_CONFIG.is_usable)
    scored = model.score(
        join_lookup(features, start_times, SERIES_KEY).where("bar_ts > first_call")
    )

    # Deduplicate with a single ranking: prefer logged rows over backfilled, then the earliest logged or latest loaded.
    common_cols = (*BAR_KEY, "prediction", "probability_1")
    logged_cols = aliased_columns(
        origin="'logged'", rank="array(1, ~unix_micros(logged_at), ~prediction_id)"
    )
    backfill_cols = aliased_columns(
        origin="'backfilled'",
        rank="array(0, unix_micros(loaded_at), bar_id)",
        model_id=_model_id_column(model),
    )
    candidates = valid_log.select(
        *common_cols, "prediction_id", *logged_cols
    ).unionByName(scored.select(*common_cols, *backfill_cols), True)
    history = last_per_key(candidates, BAR_KEY, ["rank"])
    return replace_table(
        history.select(
            *BAR_KEY, "origin", "prediction_id", "model_id", *common_cols[2:]
        ),
        output_dir,
    )


def compare_versions(bars: DataFrame, store: ModelStore) -> DataFrame:
    """Compute accuracy and log loss for every saved model version on the same bars, up to `MODELS_PER_PASS` per pass."""
    batches = list(itertools.batched(store.versions(), MODELS_PER_PASS))
    if not batches:
        return create_summary_df(bars.sparkSession, [], _COMPARISON_SCHEMA)
    rows = build_labelled_rows(bars, SERVING_CONFIG)
    if len(batches) > 1:
        rows = materialize(rows)
    results = (
        compare_candidates(rows, {model.model_id: model.log_odds() for model in models})
        for models in batches
    )
    return functools.reduce(DataFrame.union, results).selectExpr(
        "bigint(contender) AS model_id",
        "n_rows AS n_bars",
        "* EXCEPT (contender, n_rows)",
    )


def _model_id_column(model: DirectionModel) -> Column:
    return lit(model.model_id).cast("bigint")


def _predictions(features: DataFrame, model: DirectionModel) -> DataFrame:
    metadata_cols = aliased_columns(
        model_id=_model_id_column(model), bar_time=format_utc_timestamp("bar_ts")
    )
    return model.score(features).select(
        "bar_id", "series_id", *metadata_cols, "price", *_SCORE_COLUMNS
    )
