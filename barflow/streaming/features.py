"""Streaming jobs that incrementally update feature tables from the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, struct

from barflow.functions.columns import aliased_columns
from barflow.functions.numbers import finite_columns
from barflow.functions.times import month_number
from barflow.operators.features import (
    FEATURE_WINDOW_BOUNDS,
    FEATURES_DDL,
    SERVING_CONFIG,
    TRAINING_CONFIG,
)
from barflow.operators.joins import join_lookup
from barflow.operators.latest import last_n_per_key, last_per_key
from barflow.operators.restating import (
    get_affected_months,
    filter_near_changes,
    recompute_affected_features,
)
from barflow.schemas import ARRIVAL_ORDER, BAR_KEY, SERIES_KEY
from barflow.sources.tables import read_bars
from barflow.streaming.history import (
    LIVE_BAR_SCHEMA,
    LIVE_ORDER,
    InOrderJob,
    compute_live_features,
    settling_day,
)
from barflow.streaming.job import Batch, TableChanges, MicroBatchJob

_FEATURE_ROW_SCHEMA = f"message_id bigint, series_id bigint, bar_ts timestamp, price double, {FEATURES_DDL}"
_WINDOW_SPAN = sum(FEATURE_WINDOW_BOUNDS)


class TrainingRowsJob(InOrderJob):
    """Appends each bar with full windows to `training_rows` once the next bar in its series determines its target."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.output = self.table("training_rows", f"{_FEATURE_ROW_SCHEMA}, target int")

    def on_accepted(self, bars: DataFrame, batch: Batch) -> TableChanges:
        features = compute_live_features(
            bars, batch, TRAINING_CONFIG, also=settling_day
        )
        return {
            self.output: features.where("settled_on IS NOT NULL AND sma_20 IS NOT NULL")
        }


class WarmStartFeaturesJob(InOrderJob):
    """Appends scoring features to `features`, seeding state from the archive so windows are full from the start."""

    keeps_rejects = True

    def __init__(self, spark: SparkSession, output_dir: str, bars_path: str) -> None:
        super().__init__(spark, output_dir)
        self.output = self.table("features", _FEATURE_ROW_SCHEMA)
        self.start_from(
            lambda: read_bars(spark, bars_path)
            .withColumns(finite_columns(("price", "volume")))
            .where("price IS NOT NULL")
            .selectExpr(
                "bar_id AS message_id", "series_id", "bar_ts", "price", "volume"
            )
        )

    def on_accepted(self, bars: DataFrame, batch: Batch) -> TableChanges:
        return {
            self.output: compute_live_features(bars, batch, SERVING_CONFIG).where(
                "is_new"
            )
        }


class RestatedFeaturesJob(MicroBatchJob):
    """Upserts scoring features into `features` for the latest version of every bar, however late it arrives.

    Each batch recomputes its own bars and the neighbouring bars whose windows include them. Neighbours of new and
    recent bars come from the `tails` table, which holds the last 40 bars per series. `features` itself is read only for
    older bars, using the `months` table to prune the scan to the surrounding monthly partitions.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.output = self.table(
            "features", f"{_FEATURE_ROW_SCHEMA}, volume double", BAR_KEY, monthly=True
        )
        self.tails = self.table(
            "tails",
            f"series_id bigint, bars array<struct<{LIVE_BAR_SCHEMA}>>",
            SERIES_KEY,
        )
        self.months = self.table(
            "months",
            "series_id bigint, month int, least_bars bigint",
            ("series_id", "month"),
        )

    def changes(self, batch: Batch) -> TableChanges:
        tails = self.tails.read(before=batch.number, only=batch.of_its_series)
        stored = tails.selectExpr("series_id", "inline(bars)")
        if batch.number:
            stored = stored.unionByName(
                self._around_old_bars(batch, tails).select(stored.columns)
            )
        # Stored bars have a null `received_at`, so incoming messages take precedence during deduplication.
        versions = batch.usable.unionByName(stored, allowMissingColumns=True)
        latest = last_per_key(versions, BAR_KEY, ARRIVAL_ORDER)
        bars = batch.keep(
            latest.selectExpr(*stored.columns, "received_at IS NOT NULL AS is_changed")
        )

        recent = last_n_per_key(bars, SERIES_KEY, LIVE_ORDER, 2 * _WINDOW_SPAN).groupBy(
            *SERIES_KEY
        )
        by_month = bars.groupBy("series_id", month_number("bar_ts").alias("month"))
        return {
            self.output: recompute_affected_features(bars, SERVING_CONFIG, LIVE_ORDER),
            self.tails: recent.agg(
                collect_list(struct(*stored.columns[1:])).alias("bars")
            ),
            self.months: by_month.agg(
                *aliased_columns(least_bars="count(*)", has_news="max(is_changed)")
            ).where("has_news"),
        }

    def _around_old_bars(self, batch: Batch, tails: DataFrame) -> DataFrame:
        """Read the stored neighbours of late-arriving bars whose lookback window is not fully covered by `tails`."""
        full_tails = tails.where(f"size(bars) = {2 * _WINDOW_SPAN}")
        cutoffs = full_tails.selectExpr(
            "series_id",
            f"element_at(sort_array(bars.bar_ts), {_WINDOW_SPAN}) AS horizon",
        )
        late_bars = join_lookup(
            batch.usable, cutoffs, SERIES_KEY, max_keys=batch.n_series
        ).where("bar_ts <= horizon")
        late_bars = batch.keep(late_bars.select(*BAR_KEY))
        monthly_counts = self.months.read(before=batch.number, only=batch.of_its_series)
        return self.output.read(
            before=batch.number,
            only=lambda df: filter_near_changes(
                batch.of_its_series(df), late_bars, max_series=batch.n_series
            ),
            months=(
                []
                if late_bars.isEmpty()
                else get_affected_months(monthly_counts, late_bars)
            ),
        )
