"""Jobs that build and incrementally refresh feature tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barflow.functions.times import utc_midnight
from barflow.operators.features import (
    FEATURES,
    FEATURES_DDL,
    TRAINING_CONFIG,
    build_labelled_rows,
    with_features,
)
from barflow.operators.point_in_time import compute_point_in_time_features
from barflow.operators.restating import (
    filter_near_changes,
    recompute_affected_features,
    union_with_change_flag,
)
from barflow.schemas import BAR_ORDER
from barflow.sources.batch_table import BatchTable
from barflow.sources.files import Location
from barflow.sources.runs import new_run
from barflow.sources.scratch import materialize

FEATURE_LIST_FILE = "_features.json"


def write_training_table(bars: DataFrame, output_dir: str) -> DataFrame:
    """Write the complete, labelled training rows along with the ordered feature list."""
    return _write_with_feature_list(
        build_labelled_rows(bars).drop("earlier_price"), output_dir
    )


def write_point_in_time_table(bars: DataFrame, output_dir: str) -> DataFrame:
    """Write point-in-time features as of each bar's first arrival, along with the ordered feature list."""
    return _write_with_feature_list(compute_point_in_time_features(bars), output_dir)


def feature_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table maintained by `refresh`: training features and target for every bar, even if incomplete."""
    schema = (
        f"bar_id bigint, series_id bigint, outcome string, {FEATURES_DDL}, target int"
    )
    return BatchTable(spark, path, schema, ["bar_id", "series_id"])


def refresh(bars: DataFrame, table_dir: str, loaded_since: dt.date) -> DataFrame:
    """Upsert and return the feature rows added or affected by bars loaded on or after `loaded_since`.

    If the table does not exist, it is initialized from the bars loaded before that date. `outcome` is 'inserted' for
    a new bar and 'updated' for an existing bar that has a new bar in its window or directly after it.
    """
    input_cols = (*BAR_ORDER, "series_id", "price", "volume")
    is_new = col("loaded_at") >= utc_midnight(loaded_since)
    existing_df = bars.where(~is_new).select(*input_cols)
    new_df = bars.where(is_new).select(*input_cols)

    table = feature_table(bars.sparkSession, table_dir)
    table.load_once(
        lambda: with_features(existing_df, TRAINING_CONFIG).withColumn(
            "outcome", lit("loaded")
        )
    )
    context_df = materialize(
        union_with_change_flag(
            filter_near_changes(existing_df, new_df, "bar_id"), new_df
        )
    )
    affected_df = recompute_affected_features(context_df, TRAINING_CONFIG, BAR_ORDER)
    batch = table.write(
        affected_df.selectExpr("*", "if(is_changed, 'inserted', 'updated') AS outcome")
    )
    return table.read_batch(batch)


def _write_with_feature_list(df: DataFrame, output_dir: str) -> DataFrame:
    spark = df.sparkSession
    with new_run(spark, output_dir) as run_dir:
        df.write.parquet(run_dir)
        Location(spark, f"{run_dir}/{FEATURE_LIST_FILE}").write_json(FEATURES)
    return spark.read.schema(df.schema).parquet(run_dir)
