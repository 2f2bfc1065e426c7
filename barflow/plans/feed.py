"""Plans for the recorded feed. Streaming plans replay it through the live job, in arrival order where required."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs.publish import publish_ticks
from barflow.operators.features import FEATURES
from barflow.reports import feed
from barflow.schemas import BAR_KEY
from barflow.sources.scratch import new_scratch_path
from barflow.sources.tables import read_table, table_path
from barflow.sources.topics import FolderTopic
from barflow.streaming.features import (
    RestatedFeaturesJob,
    TrainingRowsJob,
    WarmStartFeaturesJob,
)
from barflow.streaming.history import RejectLogJob
from barflow.streaming.job import StreamJob
from barflow.streaming.landing import (
    DecodeFeedJob,
    DeduplicateBarsJob,
    ArchiveUpsertJob,
    WeeklyBarsJob,
)
from barflow.streaming.monitoring import FeedVolumeMonitor, FeedSessionsJob
from barflow.streaming.online import OnlineTraining
from barflow.streaming.replay import replay
from barflow.streaming.scoring import (
    DailySnapshotScoring,
    LiveAccuracy,
    LiveScoring,
    PointInTimeScoring,
)


def feed_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and value types observed in the topic."""
    return feed.audit_schema(read_table(spark, data_dir, "feed_messages"))


def feed_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile feed and archive prices over their overlapping time range for each series."""
    return feed.reconcile_prices(
        read_table(spark, data_dir, "feed_messages"),
        read_table(spark, data_dir, "price_bars"),
    )


def stream_decode_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into a typed row."""
    return _in_any_order(spark, data_dir, DecodeFeedJob).drop("received_at")


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages rejected by live scoring, with their rejection reasons."""
    return _replay(spark, data_dir, RejectLogJob).drop("payload")


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bars, keeping the first arrival of each."""
    return _replay(spark, data_dir, DeduplicateBarsJob).drop("volume")


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into weekly bars."""
    return _replay(spark, data_dir, WeeklyBarsJob).drop("first_ts", "last_ts")


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after upserting the entire feed into it."""
    archive = _replay(
        spark, data_dir, ArchiveUpsertJob, table_path(data_dir, "price_bars")
    )
    return archive.select(*BAR_KEY, "price", "volume", "origin", "message_id")


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize message arrivals by series and report the gaps between sessions."""
    return _replay(spark, data_dir, FeedSessionsJob)


def stream_approx_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily message counts and approximate distinct counts of series and bars."""
    return _in_any_order(spark, data_dir, FeedVolumeMonitor)


def stream_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled training rows from the feed."""
    return _replay(spark, data_dir, TrainingRowsJob)


def stream_features_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming features with rolling windows initialized from the archive."""
    return _replay(
        spark, data_dir, WarmStartFeaturesJob, table_path(data_dir, "price_bars")
    )


def stream_restate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute streaming features, updating them for late-arriving bars and corrections."""
    return _replay(spark, data_dir, RestatedFeaturesJob).select(
        *BAR_KEY, "message_id", "price", *FEATURES
    )


def stream_score_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every accepted bar with the current model."""
    models_path = table_path(data_dir, "stored_models")
    fallback_bars_path = table_path(data_dir, "price_bars")
    return _replay(spark, data_dir, LiveScoring, models_path, fallback_bars_path).drop(
        "bar_ts"
    )


def stream_score_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed after a cold start with an empty model store, using a fallback model trained on the archive."""
    empty_store_path = new_scratch_path(spark, "models")
    return _replay(
        spark,
        data_dir,
        LiveScoring,
        empty_store_path,
        table_path(data_dir, "price_bars"),
    ).drop("bar_time")


def stream_score_newest_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest bar per series and arrival day, using only that day's messages."""
    return _replay(
        spark, data_dir, DailySnapshotScoring, table_path(data_dir, "stored_models")
    ).drop("bars")


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bar with the model version that was active when its message arrived."""
    return _replay(
        spark, data_dir, PointInTimeScoring, table_path(data_dir, "stored_models")
    )


def stream_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's daily accuracy on the feed."""
    return _replay(spark, data_dir, LiveAccuracy, table_path(data_dir, "stored_models"))


def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feed with both an online learning model and the frozen model it was initialized from."""
    return _replay(
        spark, data_dir, OnlineTraining, table_path(data_dir, "stored_models")
    )


def stream_score_keyless_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the index ticks without message keys and score the stream as a single series."""
    scratch_dir = new_scratch_path(spark, "stream")
    topic = FolderTopic(f"{scratch_dir}/topic")
    publish_ticks(read_table(spark, data_dir, "index_ticks"), topic)
    predictions = LiveScoring(
        spark, scratch_dir, table_path(data_dir, "stored_models")
    ).catch_up(topic)
    return predictions.withColumnRenamed("message_id", "tick_id").drop(
        "series_id", "bar_ts"
    )


def _replay(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamJob], *inputs: str
) -> DataFrame:
    return replay(
        read_table(spark, data_dir, "feed_messages"),
        job(spark, new_scratch_path(spark, "stream"), *inputs),
    )


def _in_any_order(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamJob]
) -> DataFrame:
    """Stream the feed table's files directly, for jobs whose results do not depend on arrival order."""
    topic = FolderTopic(table_path(data_dir, "feed_messages"), unkeyed_series_id=None)
    return job(spark, new_scratch_path(spark, "stream")).catch_up(topic)
