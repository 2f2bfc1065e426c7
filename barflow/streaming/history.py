"""In-order bar processing: accept each new bar once and retain enough history for rolling windows."""

import logging
from abc import abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, WindowSpec
from pyspark.sql.functions import array, col, count_if, expr, lag, lead, when
from pyspark.sql.types import StructType

from barflow.functions.times import utc_date
from barflow.operators.features import LONG_WINDOW, FeatureConfig, with_features
from barflow.operators.latest import last_n_per_key
from barflow.operators.messages import ERROR_REASONS
from barflow.operators.ordered import OrderedRows, WindowColumns, running_max
from barflow.schemas import ARRIVAL_ORDER, SERIES_KEY
from barflow.sources.scratch import cached
from barflow.streaming.job import (
    RECORD_KEY_SQL,
    REJECTS_SCHEMA,
    Batch,
    TableChanges,
    MicroBatchJob,
)

log = logging.getLogger(__name__)

LIVE_ORDER = ("bar_ts", "message_id")
LIVE_BAR_SCHEMA = "message_id bigint, bar_ts timestamp, price double, volume double"

_REJECT_REASON_SQL = """
    CASE WHEN NOT is_new THEN NULL
         WHEN bar_ts = newest_ts THEN 'repeated'
         WHEN bar_ts < newest_ts THEN 'late'
    END"""
_REJECT_REASONS = ("repeated", "late", *ERROR_REASONS)

# Message counts by reject reason. The None key holds the accepted count.
ValidationCounts = dict[str | None, int]


class InOrderJob(MicroBatchJob):
    """Base job that accepts a valid bar only if it is newer than every bar already accepted for its series.

    The `history` table holds the last twenty accepted bars per series. If `keeps_rejects` is set, all other messages
    are written to the `rejects` table with their reject reason and raw payload. Each batch logs its accepted and
    rejected counts, at warning level if nothing was accepted.
    """

    keeps_rejects = False
    history_schema = LIVE_BAR_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.history = self.table(
            "history",
            f"series_id bigint, bars array<struct<{self.history_schema}>>",
            SERIES_KEY,
        )
        self._remembered = StructType.fromDDL(self.history_schema).names
        if self.keeps_rejects:
            self.needs = (*self.needs, "payload")
            self.rejects = self.table("rejects", REJECTS_SCHEMA)

    @abstractmethod
    def on_accepted(self, bars: DataFrame, batch: Batch) -> TableChanges:
        """Return job-specific table changes, given the accepted bars (flagged `is_new`) and their series' history."""

    def changes(self, batch: Batch) -> TableChanges:
        validated_df = batch.caches.enter_context(cached(self._judge(batch)))
        should_write_rejects = self.keeps_rejects and not self.rejects.has_batch(
            batch.number
        )
        # Either branch also materializes the cache of validated rows.
        _log_validation_counts(
            (
                self._write_rejects(validated_df, batch)
                if should_write_rejects
                else _count_verdicts(validated_df, batch)
            ),
            batch,
        )
        bars = validated_df.where("reason IS NULL").drop(
            "reason", "newest_ts", "payload"
        )
        return {self.history: self.tails(bars)} | self.on_accepted(bars, batch)

    def start_from(self, load_bars: Callable[[], DataFrame]) -> None:
        """Seed the history with bars treated as already accepted. They are loaded on the first run only."""
        self.history.load_once(lambda: self.tails(load_bars()))

    def tails(self, bars: DataFrame) -> DataFrame:
        """Aggregate the latest bars of each series into one `history` row."""
        recent_bars = last_n_per_key(bars, SERIES_KEY, LIVE_ORDER, LONG_WINDOW)
        return recent_bars.groupBy(*SERIES_KEY).agg(
            expr(f"collect_list(struct({', '.join(self._remembered)})) AS bars")
        )

    def _write_rejects(self, validated_df: DataFrame, batch: Batch) -> ValidationCounts:
        """Write rejects from their existing partitions and collect validation counts in the same pass."""
        messages = batch.unusable.union(
            validated_df.where("is_new").selectExpr(*self.rejects.columns)
        )
        reasons = (None, *_REJECT_REASONS)
        observation = Observation()
        counts = array(
            *(count_if(col("reason").eqNullSafe(reason)) for reason in reasons)
        ).alias("counts")
        self.rejects.write(
            messages.observe(observation, counts).where("reason IS NOT NULL"),
            batch.number,
        )
        return {
            reason: count
            for reason, count in zip(reasons, observation.get["counts"], strict=True)
            if count
        }

    def _judge(self, batch: Batch) -> DataFrame:
        """Union new bars with their history, deduplicate records and add a reject `reason` (null if accepted).

        A rejected bar never advances its series' latest timestamp, so that timestamp is simply a running maximum.
        """
        # Duplicates are adjacent after sorting and are dropped below; only heavy duplication justifies an extra shuffle.
        valid_messages = batch.usable.distinct() if batch.has_flood() else batch.usable
        new_bars = valid_messages.selectExpr("*", "true AS is_new")
        history_df = self.history.read(
            before=batch.number, only=batch.of_its_series, is_lookup=True
        )
        history_bars = history_df.selectExpr(
            "series_id", "inline(bars)", "false AS is_new"
        )
        # History bars have a null arrival time, so they sort first.
        ordered_rows = OrderedRows.of(
            new_bars.unionByName(history_bars, allowMissingColumns=True),
            SERIES_KEY,
            ARRIVAL_ORDER,
            extent=batch.extent,
            spread_like=new_bars,
        )
        if ordered_rows.slices.cuts and history_df.inputFiles():
            # Propagating the maximum across slice boundaries takes a second pass. Cache the history to avoid rereading it.
            batch.keep(history_df)
        return (
            ordered_rows.with_columns(
                previous=lag(expr(RECORD_KEY_SQL)).over(ordered_rows.window)
            )
            .running(newest_ts=running_max("bar_ts", with_current_row=False))
            .where(f"NOT is_new OR {RECORD_KEY_SQL} IS DISTINCT FROM previous")
            .to_frame()
            .selectExpr("* EXCEPT (previous)", f"{_REJECT_REASON_SQL} AS reason")
        )


class RejectLogJob(InOrderJob):
    """Outputs only `rejects`, the table of messages that live scoring cannot use."""

    keeps_rejects = True

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.output = self.rejects

    def on_accepted(self, bars: DataFrame, batch: Batch) -> TableChanges:
        return {}


def _count_verdicts(validated_df: DataFrame, batch: Batch) -> ValidationCounts:
    errors_df = (
        batch.messages.where("fault IS NOT NULL")
        .selectExpr(RECORD_KEY_SQL, "fault")
        .distinct()
        .select("fault")
    )
    return dict(
        validated_df.where("is_new")
        .select("reason")
        .union(errors_df)
        .groupBy("reason")
        .count()
        .collect()
    )


def _log_validation_counts(counts: ValidationCounts, batch: Batch) -> None:
    reject_counts = dict(counts)
    n_accepted = reject_counts.pop(None, 0)
    level = logging.INFO if n_accepted else logging.WARNING
    counts_by_reason = dict(sorted(reject_counts.items()))
    log.log(
        level,
        "batch %d: %d accepted, %d rejected %s",
        batch.number,
        n_accepted,
        sum(reject_counts.values()),
        counts_by_reason,
    )


def compute_live_features(
    bars: DataFrame,
    batch: Batch,
    config: FeatureConfig,
    also: WindowColumns | None = None,
) -> DataFrame:
    """Compute features for the bars passed to `InOrderJob.on_accepted`."""
    return with_features(bars, config, order=LIVE_ORDER, also=also, extent=batch.extent)


def settling_day(window: WindowSpec) -> dict[str, Column]:
    """Build `settled_on`: the arrival date of the next bar, which provides the label, if it arrived in this batch."""
    return {
        "settled_on": lead(when(col("is_new"), utc_date("received_at"))).over(window)
    }
