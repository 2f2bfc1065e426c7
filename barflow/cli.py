"""Command-line interface: one subcommand per recurring job, plus `run` for predefined plans."""

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from barflow.errors import BarflowError, MissingInputError
from barflow.jobs import (
    archive,
    chain,
    feature_table,
    prepare,
    publish,
    score,
    settle,
    train,
)
from barflow.models.store import ModelStore
from barflow.operators.features import RATIO_TRAINING_CONFIG, TRAINING_CONFIG
from barflow.operators.splits import SPLIT_DATE
from barflow.plans.catalog import PLANS
from barflow.session import build_session
from barflow.sources.tables import (
    read_bars,
    read_parquet,
    read_vendor_rows,
    replace_table,
)
from barflow.sources.topics import UNKEYED_SERIES, resolve_topic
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
from barflow.streaming.scoring import (
    DailySnapshotScoring,
    LiveAccuracy,
    LiveScoring,
    PointInTimeScoring,
)

log = logging.getLogger("barflow")

Command = Callable[[SparkSession, argparse.Namespace], None]

_RECIPES_BY_MOMENTUM = {
    config.momentum: config for config in (TRAINING_CONFIG, RATIO_TRAINING_CONFIG)
}
# Streaming jobs for the `live` subcommand: name -> (job class, option for its extra input or None).
_LIVE_JOBS = {
    "decode": (DecodeFeedJob, None),
    "rejects": (RejectLogJob, None),
    "first-arrivals": (DeduplicateBarsJob, None),
    "weekly-bars": (WeeklyBarsJob, None),
    "archive": (ArchiveUpsertJob, "bars"),
    "training-rows": (TrainingRowsJob, None),
    "warm-features": (WarmStartFeaturesJob, "bars"),
    "restated-features": (RestatedFeaturesJob, None),
    "daily-scores": (DailySnapshotScoring, "models"),
    "rollover-scores": (PointInTimeScoring, "models"),
    "online-training": (OnlineTraining, "models"),
    "accuracy": (LiveAccuracy, "models"),
    "sessions": (FeedSessionsJob, None),
    "counts": (FeedVolumeMonitor, None),
}
_ARGUMENTS = {
    "downloads": {
        "help": "a folder of CSV downloads, or a Parquet table with one download in each row"
    },
    "vendor_rows": {"help": "CSV downloads, or a Parquet table of their rows"},
    "bars": {"help": "typed bars: cleaned CSV files or Parquet"},
    "files": {"help": "a cleaned CSV file, or a folder of them"},
    "ticks": {"help": "a Parquet table of index ticks"},
    "models": {"help": "the folder of saved models"},
    "log": {"help": "a Parquet table of logged predictions"},
    "since": {
        "type": dt.date.fromisoformat,
        "help": "the first day of loading that the table does not cover yet",
    },
    "job": {
        "choices": list(_LIVE_JOBS),
        "metavar": "job",
        "help": "one of %(choices)s",
    },
    "topic": {
        "help": "kafka://host:port/name, or a folder that stands in for the topic"
    },
    "output": {"help": "the folder to write to"},
    "plan": {"choices": list(PLANS), "metavar": "plan", "help": "one of %(choices)s"},
    "data_dir": {"help": "the folder that holds the input tables"},
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
    "--split-date": {
        "type": dt.date.fromisoformat,
        "default": SPLIT_DATE,
        "help": "the first day of the simulation",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at unreadable text instead of setting its row aside",
    },
    "--momentum": {
        "choices": list(_RECIPES_BY_MOMENTUM),
        "default": TRAINING_CONFIG.momentum,
        "help": "how momentum is measured",
    },
    "--known-targets-only": {
        "action": "store_true",
        "help": "leave out bars that have no next price",
    },
    "--models": {"help": "the folder of saved models, for jobs that score"},
    "--bars": {"help": "the archive, for jobs that start from it"},
    "--fallback-bars": {"help": "bars to train a model on if none is saved"},
    "--series-id": {
        "type": int,
        "default": UNKEYED_SERIES,
        "help": "the series of records that have no key",
    },
    "--require-keys": {
        "action": "store_true",
        "help": "reject records that have no key",
    },
    "--newest-only": {
        "action": "store_true",
        "help": "score only each series' newest bar in every micro-batch",
    },
    "--echo": {
        "type": int,
        "default": 0,
        "metavar": "N",
        "help": "print N predictions of every micro-batch",
    },
    "--every": {"default": "5 seconds", "help": "the time between micro-batches"},
    "--catch-up": {
        "action": "store_true",
        "help": "work off what the topic holds now, then stop",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on a `BarflowError` such as missing input."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except BarflowError as error:
        log.error("%s", error)
        return 1
    return 0


def _load_downloads(spark: SparkSession, options: argparse.Namespace) -> None:
    """Parse CSV downloads into rows of string fields, quarantining malformed files and lines."""
    prepare.load_downloads(spark, options.downloads, options.output)


def _load_cleaned(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load cleaned CSV files into a bar table by column name, quarantining invalid files and lines."""
    prepare.load_cleaned_files(spark, options.files, options.output)


def _prepare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean vendor rows and split them by date into training and simulation files."""
    prepare.prepare(
        spark,
        options.vendor_rows,
        options.output,
        options.split_date,
        strict=options.strict,
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train, evaluate and save the next-bar direction model."""
    feature_config = _RECIPES_BY_MOMENTUM[options.momentum]
    train.train(
        spark,
        options.bars,
        options.models,
        feature_config,
        known_targets_only=options.known_targets_only,
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish bars to the topic as JSON messages."""
    publish.publish(spark, options.bars, resolve_topic(options.topic))


def _publish_ticks(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish index ticks to the topic as JSON messages without a key."""
    publish.publish_ticks(
        read_parquet(spark, options.ticks, "index_ticks"), resolve_topic(options.topic)
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score stored bars with the current model."""
    score.score_archive(
        read_bars(spark, options.bars),
        ModelStore(spark, options.models).current(),
        options.output,
    )


def _score_live(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score bars from the topic as they arrive, resuming from the last checkpoint."""
    job = LiveScoring(
        spark,
        options.output,
        options.models,
        options.fallback_bars,
        newest_only=options.newest_only,
        echo=options.echo,
    )
    _consume_topic(job, options)


def _run_live_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the selected streaming job on the topic, resuming from the last checkpoint."""
    job_class, input_option = _LIVE_JOBS[options.job]
    inputs = [getattr(options, input_option)] if input_option else []
    if None in inputs:
        raise MissingInputError(f"{options.job} needs --{input_option}")
    _consume_topic(job_class(spark, options.output, *inputs), options)


def _consume_topic(job: StreamJob, options: argparse.Namespace) -> None:
    topic = resolve_topic(
        options.topic, None if options.require_keys else options.series_id
    )
    if options.catch_up:
        job.catch_up(topic)
    else:
        job.start(topic, options.every).awaitTermination()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert vendor rows into an archive initialized from the given bars."""
    vendor_rows = read_vendor_rows(spark, options.vendor_rows)
    archive.merge_downloads(vendor_rows, read_bars(spark, options.bars), options.output)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Deduplicate bars to their latest version and write them sorted by series and time."""
    archive.compact(read_bars(spark, options.bars), options.output)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally refresh a feature table with bars loaded since the given date."""
    feature_table.refresh(read_bars(spark, options.bars), options.output, options.since)


def _resolve_outcomes(spark: SparkSession, options: argparse.Namespace) -> None:
    """Record the outcome of every logged prediction whose next bar has arrived."""
    settle.resolve_outcomes(
        read_parquet(spark, options.log, "prediction_log"),
        read_bars(spark, options.bars),
        options.output,
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the prediction log with scores for bars that live scoring missed."""
    prediction_log = read_parquet(spark, options.log, "prediction_log")
    model = ModelStore(spark, options.models).current()
    score.backfill(
        prediction_log, read_bars(spark, options.bars), model, options.output
    )


def _point_in_time(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a training table with point-in-time features as of each bar's first arrival."""
    feature_table.write_point_in_time_table(
        read_bars(spark, options.bars), options.output
    )


def _retrain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a new model and promote it only if it outperforms the current one on the latest bars."""
    train.retrain_and_promote(
        read_bars(spark, options.bars), ModelStore(spark, options.models)
    )


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    """Prepare, train, publish and score in one run."""
    chain.run_all(spark, options.vendor_rows, options.output, options.split_date)


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined plan on a data directory."""
    result = PLANS[options.plan](spark, options.data_dir)
    if options.output:
        replace_table(result, options.output)
    else:
        result.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barflow", description="Price bars on Spark: vendor text to predictions."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    stream_args = ("--series-id", "--require-keys", "--every", "--catch-up")
    add_command("load", _load_downloads, "downloads", "output")
    add_command("load-cleaned", _load_cleaned, "files", "output")
    add_command(
        "prepare", _prepare, "vendor_rows", "output", "--split-date", "--strict"
    )
    add_command("train", _train, "bars", "models", "--momentum", "--known-targets-only")
    add_command("publish", _publish, "bars", "topic")
    add_command("publish-ticks", _publish_ticks, "ticks", "topic")
    add_command("score", _score, "bars", "models", "output")
    add_command(
        "score-live",
        _score_live,
        "topic",
        "models",
        "output",
        "--fallback-bars",
        "--newest-only",
        "--echo",
        *stream_args,
    )
    add_command("chain", _run_pipeline, "vendor_rows", "output", "--split-date")
    add_command(
        "live",
        _run_live_job,
        "job",
        "topic",
        "output",
        "--models",
        "--bars",
        *stream_args,
    )
    add_command("merge", _merge, "vendor_rows", "bars", "output")
    add_command("compact", _compact, "bars", "output")
    add_command("refresh", _refresh, "bars", "output", "since")
    add_command("settle", _resolve_outcomes, "log", "bars", "output")
    add_command("backfill", _backfill, "log", "bars", "models", "output")
    add_command("point-in-time", _point_in_time, "bars", "output")
    add_command("retrain", _retrain, "bars", "models")
    add_command("run", _run_plan, "plan", "data_dir", "--output")
    return parser
