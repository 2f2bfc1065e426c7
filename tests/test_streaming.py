"""Test streaming jobs on edge-case data: results must not depend on batch boundaries, restarts or retries."""

import json
import logging
import shutil
from collections.abc import Callable
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf

from barflow.errors import MissingInputError, MissingModelError, StorageError
from barflow.jobs.publish import publish
from barflow.models.direction import DirectionModel
from barflow.models.store import ModelStore
from barflow.operators.features import FEATURES
from barflow.plans import feed, feed_sql
from barflow.plans.shared_sql import SERVING_FEATURES
from barflow.sources.batch_table import BatchTable
from barflow.sources.tables import read_output, read_table, table_path
from barflow.sources.topics import FolderTopic
from barflow.streaming import history
from barflow.streaming.features import (
    RestatedFeaturesJob,
    TrainingRowsJob,
    WarmStartFeaturesJob,
)
from barflow.streaming.history import RejectLogJob
from barflow.streaming.job import Batch, StreamJob
from barflow.streaming.landing import (
    DecodeFeedJob,
    DeduplicateBarsJob,
    ArchiveUpsertJob,
    WeeklyBarsJob,
)
from barflow.streaming.monitoring import FeedVolumeMonitor, FeedSessionsJob
from barflow.streaming.online import Lessons, OnlineTraining
from barflow.streaming.replay import replay
from barflow.streaming.scoring import (
    DailySnapshotScoring,
    LiveAccuracy,
    LiveScoring,
    PointInTimeScoring,
)
from tests import brute_force
from tests.comparing import as_pandas, as_tuples, assert_rows_equal, run_sql
from tests.odd_tables import DAY, FEED_START, write_table

JOBS = {
    DecodeFeedJob: (None, feed_sql.DECODED_MESSAGES),
    DeduplicateBarsJob: (None, feed_sql.FIRST_ARRIVALS),
    WeeklyBarsJob: (None, feed_sql.WEEKLY_BARS),
    FeedSessionsJob: (None, feed_sql.SESSIONS),
    TrainingRowsJob: (None, feed_sql.TRAINING_ROWS),
    RestatedFeaturesJob: (None, feed_sql.RESTATED_FEATURES),
    ArchiveUpsertJob: ("price_bars", feed_sql.UPSERTED_ARCHIVE),
    WarmStartFeaturesJob: ("price_bars", feed_sql.WARM_FEATURES),
    DailySnapshotScoring: ("stored_models", feed_sql.DAILY_SNAPSHOT_SCORES),
    PointInTimeScoring: ("stored_models", feed_sql.ROLLOVER_SCORES),
    LiveAccuracy: ("stored_models", feed_sql.DAILY_ACCURACY),
}

ACCEPTED_BARS_SQL = f"""
WITH {feed_sql.FEED}
SELECT message_id, arrival_day, lead(arrival_day) OVER (PARTITION BY series_id ORDER BY bar_ts) AS settled_on,
    {SERVING_FEATURES}, target
FROM live"""


@pytest.fixture
def topic(tmp_path: Path) -> FolderTopic:
    (tmp_path / "topic").mkdir()
    return FolderTopic(str(tmp_path / "topic"), unkeyed_series_id=None)


@pytest.fixture
def rough_ride(odd_dir, topic, monkeypatch, at_scale) -> Callable[..., DataFrame]:
    """Run a job on the edge-case messages in three deliveries, restarting it for each.

    The second delivery ends partway through the duplicates of one message. Its batch fails once, right after writing
    the job's output, which forces a retry. The third delivery redelivers the records immediately preceding it.
    """
    records = pq.read_table(table_path(odd_dir, "feed_messages"))
    records = records.sort_by(
        [("received_at", "ascending"), ("message_id", "ascending")]
    )
    most_duplicated_id = pc.mode(records["message_id"])[0]["mode"]
    duplicate_offset = pc.index(records["message_id"], most_duplicated_id).as_py() + 5
    split_offsets = [duplicate_offset // 2, duplicate_offset]
    original_write = BatchTable.write

    def run(make_job: Callable[[], StreamJob], n_redelivered: int = 40) -> DataFrame:
        pq.write_table(records[: split_offsets[0]], f"{topic.path}/first.parquet")
        make_job().catch_up(topic)

        pq.write_table(
            records[split_offsets[0] : split_offsets[1]], f"{topic.path}/second.parquet"
        )
        failing_job = make_job()

        def write_and_fail(
            table: BatchTable, rows: DataFrame, batch: int | None = None
        ) -> None:
            original_write(table, rows, batch)
            if table is failing_job.output:
                raise OSError("the storage went away")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="the storage went away"
        ):
            patch.setattr(BatchTable, "write", write_and_fail)
            failing_job.catch_up(topic)

        pq.write_table(
            records[split_offsets[1] - n_redelivered :], f"{topic.path}/third.parquet"
        )
        return make_job().catch_up(topic)

    return run


def send(topic: FolderTopic, first_id: int, *bars: tuple[int, int]) -> None:
    """Write a file to the topic with one message per (series ID, day of March 2024) pair."""
    messages = [
        (
            message_id,
            series_id,
            FEED_START,
            b'{"Date": "2024-03-%02d", "Price": %d}' % (day, day),
        )
        for message_id, (series_id, day) in enumerate(bars, first_id)
    ]
    messages_table = pq.read_table(
        write_table(Path(topic.path).parent, "feed_messages", messages)
    )
    pq.write_table(messages_table, f"{topic.path}/from-{first_id}.parquet")


def brier_score(probabilities: pd.Series, bars: pd.DataFrame) -> float:
    return ((probabilities - bars["target"])[bars["settled_on"].notna()] ** 2).mean()


@pytest.mark.parametrize("job", JOBS)
def test_output_is_unaffected_by_restarts_and_retries(
    spark, odd_dir, tmp_path, rough_ride, job
):
    input_table, reference_sql = JOBS[job]
    input_paths = [table_path(odd_dir, input_table)] if input_table else []
    result_df = rough_ride(lambda: job(spark, str(tmp_path / "job"), *input_paths))
    expected = run_sql(odd_dir, reference_sql)
    assert expected.num_rows
    assert_rows_equal(result_df.select(expected.column_names), expected)


def test_every_message_is_scored_or_rejected_exactly_once(
    spark, odd_dir, tmp_path, rough_ride
):
    def make_job() -> LiveScoring:
        return LiveScoring(
            spark, str(tmp_path / "job"), table_path(odd_dir, "stored_models")
        )

    predictions_df = rough_ride(make_job)
    rejects_df = make_job().rejects.read()
    assert_rows_equal(
        predictions_df.drop("bar_ts"), run_sql(odd_dir, feed_sql.LIVE_SCORES)
    )
    assert_rows_equal(
        rejects_df.drop("payload"), run_sql(odd_dir, feed_sql.REJECTED_MESSAGES)
    )

    rejected = as_pandas(rejects_df, "message_id")
    sent = as_pandas(
        run_sql(odd_dir, "SELECT DISTINCT message_id, payload FROM feed_messages"),
        "message_id",
    )
    assert rejected["payload"].tolist() == sent.loc[rejected.index, "payload"].tolist()
    assert set(rejected["reason"]) == {
        "not_json",
        "no_series",
        "bad_date",
        "bad_price",
        "repeated",
        "late",
    }


def test_rejects_are_counted_during_write_and_retry_logs_same_counts(
    spark, odd_dir, tmp_path, monkeypatch, caplog
):
    job = LiveScoring(spark, str(tmp_path), table_path(odd_dir, "stored_models"))
    topic = FolderTopic(table_path(odd_dir, "feed_messages"), None)
    with caplog.at_level(logging.INFO, "barflow"):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="the storage went away"
        ):
            patch.setattr(
                history,
                "_count_verdicts",
                Mock(side_effect=AssertionError("a pass only for counting")),
            )
            patch.setattr(
                job.output, "write", Mock(side_effect=OSError("the storage went away"))
            )
            job.catch_up(topic)
        n_scored = job.catch_up(topic).count()

    expected = run_sql(odd_dir, feed_sql.REJECTED_MESSAGES)
    assert_rows_equal(job.rejects.read().drop("payload"), expected)
    reason_counts = expected.to_pandas()["reason"].value_counts().sort_index().to_dict()
    log_messages = [
        record.message for record in caplog.records if "accepted" in record.message
    ]
    assert (
        log_messages
        == [
            f"batch 0: {n_scored} accepted, {expected.num_rows} rejected {reason_counts}"
        ]
        * 2
    )


def test_approximate_counts_are_close_to_exact_counts(
    spark, odd_dir, sample_dir, tmp_path, rough_ride
):
    """`n_rows` includes duplicates, so redelivery is disabled to match the source table exactly."""
    results = {
        odd_dir: rough_ride(
            lambda: FeedVolumeMonitor(spark, str(tmp_path / "job")), n_redelivered=0
        ),
        sample_dir: feed.stream_approx_feed_counts(spark, sample_dir),
    }
    for data_dir, result_df in results.items():
        actual = as_pandas(result_df, "arrival_day")
        exact = as_pandas(run_sql(data_dir, feed_sql.EXACT_DAILY_COUNTS), "arrival_day")
        assert actual["n_rows"].equals(exact["n_rows"])
        for metric in ("series", "bars", "bars_to_date"):
            assert actual[f"approx_{metric}"].tolist() == pytest.approx(
                exact[f"n_{metric}"].tolist(), rel=0.05, abs=2
            )


def write_daily_feed(data_dir: Path, n_days: int, n_series: int = 1) -> str:
    """Write a feed of series with price momentum, each bar arriving on its own date, and return the data directory."""
    rng, prices, messages = np.random.default_rng(0), [np.full(n_series, 100.0)] * 6, []
    for day in range(n_days):
        is_up = rng.logistic(size=n_series) < 30 * (prices[-1] / prices[-6] - 1)
        prices.append(prices[-1] * np.where(is_up, 1.01, 1 / 1.01))
        bars = (
            {"Date": f"{FEED_START + day * DAY:%F}", "Price": price}
            for price in prices[-1]
        )
        messages += [(FEED_START + day * DAY, json.dumps(bar).encode()) for bar in bars]
    write_table(
        data_dir,
        "feed_messages",
        [(i, i % n_series, *message) for i, message in enumerate(messages)],
    )
    return str(data_dir)


def run_online_training(
    spark, data_dir: str, work_dir: Path, initial_model: DirectionModel
) -> tuple[OnlineTraining, pd.DataFrame]:
    ModelStore(spark, str(work_dir / "start")).publish(initial_model)
    job = OnlineTraining(
        spark, str(work_dir / "learner"), str(work_dir / "start"), prior_labels=20
    )
    return job, as_pandas(
        job.catch_up(FolderTopic(table_path(data_dir, "feed_messages"), None)),
        "message_id",
    )


def test_online_training_uses_only_labels_from_earlier_days(
    spark, odd_dir, tmp_path, rough_ride
):
    _, single_batch_scores = run_online_training(
        spark, odd_dir, tmp_path, DirectionModel(21.0, (("Momentum_5", -0.2),))
    )
    result_df = rough_ride(
        lambda: OnlineTraining(
            spark, str(tmp_path / "job"), str(tmp_path / "start"), prior_labels=20
        )
    )
    scores = as_pandas(result_df, "message_id")
    bars = as_pandas(run_sql(odd_dir, ACCEPTED_BARS_SQL), "message_id")
    pd.testing.assert_frame_equal(scores, single_batch_scores)
    label_dates = bars["settled_on"].dropna()
    assert scores["n_learned"].tolist() == [
        (label_dates < day).sum() for day in bars["arrival_day"]
    ]
    assert brier_score(scores["probability_1"], bars) < 0.9 * brier_score(
        scores["frozen_probability_1"], bars
    )


def test_online_training_updates_on_first_label_of_single_series(spark, tmp_path):
    job, scores = run_online_training(
        spark, write_daily_feed(tmp_path, n_days=3), tmp_path, DirectionModel(0.0, ())
    )
    first_move, second_move = np.sign(np.diff(scores["price"]))
    assert np.sign(scores["probability_1"] - 0.5).tolist() == [0, 0, first_move]

    last_bar = as_pandas(run_sql(str(tmp_path), ACCEPTED_BARS_SQL), "message_id").iloc[
        -1
    ]
    updated_probability = 1 / (
        1
        + np.exp(
            -np.dot(job.models.current().coefficients, [1, *last_bar[list(FEATURES)]])
        )
    )
    assert (
        np.sign(updated_probability - scores["probability_1"].iloc[-1]) == second_move
    )


def test_online_training_converges_to_reference_fit(spark, tmp_path):
    stale_model = DirectionModel(21.0, (("Momentum_5", -0.2),))
    job, _ = run_online_training(
        spark, write_daily_feed(tmp_path, n_days=50, n_series=40), tmp_path, stale_model
    )
    bars = as_pandas(run_sql(str(tmp_path), ACCEPTED_BARS_SQL), "message_id").dropna(
        subset="settled_on"
    )
    model = brute_force.ReferenceLogisticRegression(bars)
    min_loss, excess_losses = model.log_loss(bars), []
    for candidate in (stale_model, job.models.current()):
        model.coefficients = np.array(candidate.coefficients)
        excess_losses.append(model.log_loss(bars) - min_loss)
    assert excess_losses[0] > 0.3 and excess_losses[1] < 0.003


def test_backlog_day_increases_correction_without_overshooting():
    def make_daily_stats(n_labels: int) -> Lessons:
        """Build one day's statistics for labels that are 60% positive, each predicted with probability 0.5."""
        return Lessons(
            n_labels, 0, 0.1 * n_labels * np.eye(5)[0], 0.25 * n_labels * np.eye(15)[0]
        ).as_one_day()

    baseline = sum((make_daily_stats(1_000) for _ in range(60)), Lessons())
    assert (
        0.3
        < baseline.correction(200)[0]
        < (baseline + make_daily_stats(60_000)).correction(200)[0]
        < 0.4
    )


def test_online_training_does_not_degrade_well_fitted_model(spark, sample_dir):
    scores = as_pandas(feed.stream_online_training(spark, sample_dir), "message_id")
    frozen_probabilities = as_pandas(
        run_sql(sample_dir, feed_sql.LIVE_SCORES), "message_id"
    )["probability_1"]
    assert scores["frozen_probability_1"].to_dict() == pytest.approx(
        frozen_probabilities.to_dict()
    )
    bars = as_pandas(run_sql(sample_dir, ACCEPTED_BARS_SQL), "message_id")
    assert brier_score(scores["probability_1"], bars) < 1.02 * brier_score(
        frozen_probabilities, bars
    )


def test_cold_start_scores_with_model_fitted_on_archive(spark, sample_dir, caplog):
    with caplog.at_level(logging.WARNING, "barflow"):
        scores = as_pandas(
            feed.stream_score_without_model(spark, sample_dir), "message_id"
        )
    assert "fallback with test accuracy" in caplog.text
    bars = as_pandas(run_sql(sample_dir, ACCEPTED_BARS_SQL), "message_id")
    assert scores.index.equals(bars.index)

    archive = brute_force.build_labelled_bars(
        brute_force.read_bars(sample_dir), ratio=True
    )
    model = brute_force.ReferenceLogisticRegression(archive)
    min_loss = model.log_loss(archive)
    log_odds = np.log(scores["probability_1"] / scores["probability_0"])
    model.coefficients, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(len(bars)), bars[list(FEATURES)]]), log_odds
    )
    assert model.log_odds(bars) == pytest.approx(log_odds.to_numpy(), abs=1e-6)
    assert model.log_loss(archive) == pytest.approx(min_loss, rel=0.005)


def test_fallback_is_trained_once_and_saved_model_takes_precedence(
    spark, odd_dir, tmp_path
):
    job_dir, models_dir, missing_dir = (
        str(tmp_path / name) for name in ("job", "models", "gone")
    )
    with pytest.raises(MissingModelError):
        LiveScoring(spark, job_dir, models_dir)
    fallback_model = LiveScoring(
        spark, job_dir, models_dir, table_path(odd_dir, "price_bars")
    ).model
    assert LiveScoring(spark, job_dir, models_dir, missing_dir).model == fallback_model
    saved_model = ModelStore(spark, models_dir).publish(DirectionModel(1.0, ()))
    assert LiveScoring(spark, job_dir, models_dir, missing_dir).model == saved_model


def test_newest_only_emits_one_bar_per_series_and_batch(
    spark, odd_dir, tmp_path, topic, capsys
):
    job = LiveScoring(
        spark,
        str(tmp_path / "job"),
        table_path(odd_dir, "stored_models"),
        newest_only=True,
        echo=1,
    )
    send(topic, 1, (1, 4), (1, 5), (2, 3), (1, 2))
    job.catch_up(topic)
    assert "2024-03-05 00:00:00" in capsys.readouterr().out
    send(topic, 5)
    job.catch_up(topic)
    send(topic, 6, (1, 6), (1, 7))
    assert sorted(as_tuples(job.catch_up(topic).select("series_id", "price"))) == [
        (1, 5),
        (1, 7),
        (2, 3),
    ]


def test_running_stream_picks_up_newly_saved_model(spark, tmp_path, topic):
    store = ModelStore(spark, str(tmp_path / "models"))
    job = PointInTimeScoring(spark, str(tmp_path / "job"), store.path)
    send(topic, 1, (1, 1))
    query = job.start(topic, every="100 milliseconds")
    try:
        query.processAllAvailable()
        store.publish(DirectionModel(2.0, ()))
        topic.send(spark.sql("""
            SELECT 2L AS message_id, 1L AS series_id, now() AS received_at,
                binary('{"Date": "2024-03-02", "Price": 2}') AS payload"""))
        query.processAllAvailable()
    finally:
        query.stop()
    scored_df = (
        job.output.read()
        .orderBy("message_id")
        .select("message_id", "model_id", "prediction")
    )
    assert as_tuples(scored_df) == [(1, None, None), (2, 1, 1)]


def test_scores_all_bars_from_daily_files_despite_duplicate_line_numbers(
    spark, odd_dir, tmp_path, topic
):
    job = LiveScoring(
        spark, str(tmp_path / "job"), table_path(odd_dir, "stored_models")
    )
    for batch_bars in ([(1, 4), (1, 5)], [(2, 5)]):
        for series_id, day in batch_bars:
            csv_path = tmp_path / f"{series_id}-march-{day}.csv"
            csv_path.write_text(
                f"Date,Price,Open,High,Low,Volume,Change_Pct\n2024-03-0{day},{day},1,1,1,0,0\n"
            )
            publish(spark, str(csv_path), topic)
        predictions_df = job.catch_up(topic)
    assert sorted(as_tuples(predictions_df.select("series_id", "price"))) == [
        (1, 4),
        (1, 5),
        (2, 5),
    ]


def test_missing_topic_raises(spark, tmp_path):
    with pytest.raises(MissingInputError, match="topic not found"):
        DecodeFeedJob(spark, str(tmp_path / "job")).catch_up(
            FolderTopic(str(tmp_path / "nowhere"))
        )


def test_published_bars_are_scored_by_previously_saved_model(spark, tmp_path, topic):
    store = ModelStore(spark, str(tmp_path / "models"))
    store.publish(DirectionModel(2.0, ()))
    publish(
        spark,
        write_table(
            tmp_path, "price_bars", [(1, 1, FEED_START, *[1.0] * 6, FEED_START)]
        ),
        topic,
    )
    scored_df = PointInTimeScoring(spark, str(tmp_path / "job"), store.path).catch_up(
        topic
    )
    assert as_tuples(scored_df.select("model_id", "prediction")) == [(1, 1)]


def test_unkeyed_messages_use_default_series_unless_keys_are_required(
    spark, odd_dir, tmp_path, topic, caplog
):
    send(topic, 1, (None, 4), (None, 5), (None, 3))
    models_path = table_path(odd_dir, "stored_models")
    with caplog.at_level(logging.INFO, "barflow"):
        default_key_df = LiveScoring(
            spark, str(tmp_path / "named"), models_path
        ).catch_up(FolderTopic(topic.path, 8))
        required_key_df = LiveScoring(
            spark, str(tmp_path / "keyed"), models_path
        ).catch_up(topic)
    assert sorted(as_tuples(default_key_df.select("series_id", "price"))) == [
        (8, 4),
        (8, 5),
    ]
    assert required_key_df.isEmpty()
    assert [
        (record.levelname, record.message)
        for record in caplog.records
        if "accepted" in record.message
    ] == [
        ("INFO", "batch 0: 2 accepted, 1 rejected {'late': 1}"),
        ("WARNING", "batch 0: 0 accepted, 3 rejected {'no_series': 3}"),
    ]


def test_new_checkpoint_with_existing_tables_raises(spark, tmp_path, topic):
    send(topic, 1, (1, 1))
    DecodeFeedJob(spark, str(tmp_path / "job")).catch_up(topic)
    shutil.copytree(
        tmp_path / "job",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(StorageError, match="another checkpoint"):
        DecodeFeedJob(spark, str(tmp_path / "restored")).catch_up(topic)


def publish_bars(spark, topic: FolderTopic, series_ids: range, days: range) -> None:
    """Publish one bar per series and day offset from 2000-01-01. Later calls get a later `received_at`."""
    bars_df = spark.range(
        series_ids.start, series_ids.stop, numPartitions=1
    ).selectExpr(
        "id AS series_id",
        f"explode(sequence({days[0]}, {days[-1]}, {days.step})) AS day",
    )
    payload_expr = "binary(to_json(named_struct('Date', date_add('2000-01-01', day), 'Price', day))) AS payload"
    topic.send(
        bars_df.selectExpr(
            "bigint(day) AS message_id",
            "series_id",
            "now() AS received_at",
            payload_expr,
        )
    )


def rows_scanned(rows: DataFrame) -> int:
    """Execute the DataFrame and return its file scan's output row count. The plan must not contain a shuffle."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize(
    ("job", "n_series", "days"),
    [
        (DeduplicateBarsJob, (3, 3), (range(0, 200), range(-1_800, 200))),
        (RestatedFeaturesJob, (3, 3), (range(0, 200), range(-1_800, 200))),
        (RejectLogJob, (4_000, 40_000), (range(1), range(1))),
    ],
)
def test_small_batch_scan_grows_sublinearly_with_history(
    spark, tmp_path, monkeypatch, job, n_series, days
):
    def measure_scan(work_dir: Path, n_series: int, days: range) -> int:
        topic = FolderTopic(str(work_dir / "topic"))
        lookups = []
        original_lookup = Batch.of_its_series
        publish_bars(spark, topic, range(n_series), days)
        job(spark, str(work_dir)).catch_up(topic)
        # Publish one duplicate of an old bar and one new bar.
        publish_bars(spark, topic, range(1), range(75, 201, 125))
        with monkeypatch.context() as patch:
            patch.setattr(
                Batch,
                "of_its_series",
                lambda *args: lookups.append(original_lookup(*args)) or lookups[-1],
            )
            job(spark, str(work_dir)).catch_up(topic)
        return sum(map(rows_scanned, lookups))

    n_scanned_small, n_scanned_large = (
        measure_scan(tmp_path / str(i), n_series[i], days[i]) for i in (0, 1)
    )
    assert 0 < n_scanned_large < 2 * n_scanned_small


@pytest.mark.usefixtures("at_scale")
def test_sliced_batch_reads_history_once(spark, odd_dir, tmp_path, monkeypatch):
    job = WarmStartFeaturesJob(spark, str(tmp_path), table_path(odd_dir, "price_bars"))
    n_stored = job.history.read().count()
    n_read = spark.sparkContext.accumulator(0)
    original_lookup = Batch.of_its_series
    counting_filter = udf(
        lambda _: n_read.add(1) or True, "boolean"
    ).asNondeterministic()("series_id")
    monkeypatch.setattr(
        Batch,
        "of_its_series",
        lambda batch, rows: original_lookup(batch, rows.where(counting_filter)),
    )
    features_df = job.catch_up(FolderTopic(table_path(odd_dir, "feed_messages"), None))
    assert n_read.value == n_stored
    assert_rows_equal(features_df, run_sql(odd_dir, feed_sql.WARM_FEATURES))


def test_open_sessions_are_extended_without_reading_closed_sessions(
    spark, odd_dir, tmp_path, monkeypatch
):
    job = FeedSessionsJob(spark, str(tmp_path))
    monkeypatch.setattr(job.output, "read", lambda: None)
    replay(read_table(spark, odd_dir, "feed_messages"), job, min_batches=3)
    assert_rows_equal(
        read_output(spark, job.output.path), run_sql(odd_dir, feed_sql.SESSIONS)
    )
    assert not list(tmp_path.glob("replay-*"))
