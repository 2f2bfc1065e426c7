"""Streaming jobs that score the live feed."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import col, collect_list, desc, expr, lit, struct, when

from barflow.functions.columns import aliased_columns
from barflow.functions.times import utc_date, format_utc_timestamp
from barflow.jobs.train import load_or_train
from barflow.models.direction import with_scores
from barflow.models.store import ModelStore
from barflow.operators.features import LONG_WINDOW, SERVING_CONFIG, with_features
from barflow.operators.latest import last_n_distinct
from barflow.operators.slices import Extent
from barflow.streaming.history import (
    LIVE_BAR_SCHEMA,
    LIVE_ORDER,
    InOrderJob,
    compute_live_features,
    settling_day,
)
from barflow.streaming.job import Batch, TableChanges, MicroBatchJob

_SCORES_SCHEMA = "bar_time string, price double, prediction int, probability_0 double, probability_1 double"


class LiveScoring(InOrderJob):
    """Scores every accepted bar with the current saved model and writes to the `predictions` table.

    If no model is saved and `bars_path` is given, a fallback model is trained on those bars once and reused across
    restarts. With `newest_only`, each batch outputs only the latest bar per series. `echo` sets how many of each
    batch's latest predictions are also printed.
    """

    keeps_rejects = True

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model_dir: str,
        bars_path: str | None = None,
        *,
        newest_only: bool = False,
        echo: int = 0,
    ) -> None:
        super().__init__(spark, output_dir)
        self.model = load_or_train(
            spark, model_dir, bars_path, f"{output_dir}/fallback_model"
        )
        self.newest_only = newest_only
        self.echo = echo
        self.output = self.table(
            "predictions",
            f"message_id bigint, series_id bigint, bar_ts timestamp, {_SCORES_SCHEMA}",
        )

    def on_accepted(self, bars: DataFrame, batch: Batch) -> TableChanges:
        scoring_filter = (
            "is_new AND next_price IS NULL" if self.newest_only else "is_new"
        )
        scored_df = self.model.score(
            compute_live_features(bars, batch, SERVING_CONFIG).where(scoring_filter)
        )
        predictions = scored_df.withColumn("bar_time", format_utc_timestamp("bar_ts"))
        if self.echo:
            sorted_predictions = predictions.select(self.output.columns).orderBy(
                desc("bar_ts"), "series_id"
            )
            sorted_predictions.drop("message_id", "bar_ts").show(
                self.echo, truncate=False
            )
        return {self.output: predictions}


class PointInTimeScoring(InOrderJob):
    """Scores each accepted bar with the model version active at its arrival time. Every batch rereads the store."""

    def __init__(self, spark: SparkSession, output_dir: str, model_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.store = ModelStore(spark, model_dir)
        self.output = self.table(
            "predictions",
            "message_id bigint, series_id bigint, model_id bigint, probability_1 double, prediction int",
        )

    def on_accepted(self, bars: DataFrame, batch: Batch) -> TableChanges:
        model_id = log_odds = when(lit(False), None)
        for saved_at, model in self.store.in_force(
            batch.first_arrival, batch.last_arrival
        ):
            is_available = expr(f"unix_micros(received_at) >= {saved_at}")
            model_id = model_id.when(is_available, model.model_id)
            log_odds = log_odds.when(is_available, model.log_odds())
        scored_df = with_scores(
            compute_live_features(bars, batch, SERVING_CONFIG).where("is_new"),
            log_odds.cast("double"),
        )
        return {self.output: scored_df.withColumn("model_id", model_id.cast("bigint"))}


class LiveAccuracy(InOrderJob):
    """Evaluates each prediction when its series' next bar arrives, and maintains the `daily_accuracy` table.

    Pending predictions are stored in the history, so the original prediction is evaluated even if the model changes.
    """

    history_schema = f"{LIVE_BAR_SCHEMA}, called int"

    def __init__(self, spark: SparkSession, output_dir: str, model_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.model = ModelStore(spark, model_dir).current()
        self.output = self.table(
            "daily_accuracy",
            "arrival_day date, n_settled bigint, n_correct bigint, accuracy double",
            ["arrival_day"],
        )

    def on_accepted(self, bars: DataFrame, batch: Batch) -> TableChanges:
        scored_df = self.model.score(
            compute_live_features(bars, batch, SERVING_CONFIG, also=settling_day)
        )
        history_columns = (
            "series_id",
            *LIVE_ORDER,
            "price",
            "volume",
            "coalesce(called, prediction) AS called",
        )
        predictions = batch.keep(
            scored_df.selectExpr(*history_columns, "target", "settled_on")
        )
        new_counts = predictions.where("settled_on IS NOT NULL").selectExpr(
            "settled_on AS arrival_day",
            "1L AS n_settled",
            "bigint(called = target) AS n_correct",
        )
        stored_counts = self.output.read(before=batch.number).where(
            col("arrival_day") >= batch.first_day
        )
        totals = (
            new_counts.unionByName(stored_counts.drop("accuracy"))
            .groupBy("arrival_day")
            .agg(
                *aliased_columns(n_settled="sum(n_settled)", n_correct="sum(n_correct)")
            )
            .selectExpr("*", "n_correct / n_settled AS accuracy")
        )
        return {self.output: totals, self.history: self.tails(predictions)}


class DailySnapshotScoring(MicroBatchJob):
    """Scores the latest bar per series and arrival date, using features from that day's messages only.

    History resets at midnight. Each `predictions` row stores the bars used for its features, so the result is the same
    whether a day arrives in one micro-batch or several.
    """

    def __init__(self, spark: SparkSession, output_dir: str, model_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.model = ModelStore(spark, model_dir).current()
        self.output = self.table(
            "predictions",
            f"series_id bigint, arrival_day date, message_id bigint, {_SCORES_SCHEMA}, bars array<struct<{LIVE_BAR_SCHEMA}>>",
            ("series_id", "arrival_day"),
        )

    def changes(self, batch: Batch) -> TableChanges:
        key_columns = self.output.keys
        bar_columns = ("message_id", "bar_ts", "price", "volume")
        new_bars = batch.usable.select(
            "series_id", utc_date("received_at").alias("arrival_day"), *bar_columns
        )
        if batch.has_flood():
            new_bars = new_bars.distinct()
        stored_predictions = self.output.read(
            before=batch.number, only=batch.of_its_series
        )
        stored_bars = stored_predictions.where(
            col("arrival_day") >= batch.first_day
        ).selectExpr(*key_columns, "inline(bars)")
        recent_bars = last_n_distinct(
            new_bars.unionByName(stored_bars), key_columns, LIVE_ORDER, LONG_WINDOW
        )

        def collect_daily_bars(window: WindowSpec) -> dict[str, Column]:
            unbounded_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return {"bars": collect_list(struct(*bar_columns)).over(unbounded_window)}

        extent = Extent.of_groups_up_to(LONG_WINDOW)
        features = with_features(
            recent_bars,
            SERVING_CONFIG,
            keys=key_columns,
            order=LIVE_ORDER,
            also=collect_daily_bars,
            extent=extent,
        )
        latest_predictions = self.model.score(features.where("next_price IS NULL"))
        return {
            self.output: latest_predictions.withColumn(
                "bar_time", format_utc_timestamp("bar_ts")
            )
        }
