"""Staging of intermediate tables for multi-step operators."""

from pyspark.sql import DataFrame

from barflow.llm.text import CHUNK_BYTES
from barflow.session import temporary_settings
from barflow.sources.scratch import materialize

_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if this introduces an extra shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Each Arrow batch is buffered several times during transfer to Python, which needs only one chunk at a time.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * CHUNK_BYTES),
}


def materialise(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and write it to shared storage, so that it survives executor loss.

    Spark splits a skewed join key across tasks only if both sides come directly from a shuffle. Aggregates are
    therefore staged before being joined back to their source rows.
    """
    with temporary_settings(df.sparkSession, _STEP_SETTINGS):
        return materialize(df)
