"""End-to-end pipeline from raw vendor data to live predictions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from barflow.jobs.prepare import prepare
from barflow.jobs.publish import publish
from barflow.jobs.train import train
from barflow.operators.features import RATIO_TRAINING_CONFIG
from barflow.operators.splits import SPLIT_DATE
from barflow.sources.runs import new_run
from barflow.sources.topics import FolderTopic
from barflow.streaming.scoring import LiveScoring


def run_all(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    split_date: dt.date = SPLIT_DATE,
) -> DataFrame:
    """Prepare vendor rows, train on bars before `split_date`, then publish the rest and score them as a stream.

    Each stage reads the previous stage's output under `output_dir`, and any error aborts the run. The topic and
    predictions depend on this run's files and model, so they are written to a per-run directory under `live/`. A rerun
    therefore produces the same result as a fresh run on its input, without duplicates. Returns the predictions table.
    """
    model_dir = f"{output_dir}/models"
    prepared = prepare(
        spark, input_path, f"{output_dir}/prepared", split_date, newest_only=True
    )
    train(spark, prepared.training_dir, model_dir, RATIO_TRAINING_CONFIG)
    with new_run(spark, f"{output_dir}/live") as run_dir:
        topic = FolderTopic(f"{run_dir}/topic")
        publish(spark, prepared.simulation_dir, topic)
        return LiveScoring(spark, run_dir, model_dir).catch_up(topic)
