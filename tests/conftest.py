"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from barflow.operators.joins import BROADCAST_ROWS_SETTING
from barflow.operators.slices import MIN_ROWS_SETTING
from barflow.schemas import TABLES
from barflow.session import build_session, temporary_settings
from tests.odd_tables import write_edge_case_tables, write_table

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session with a large UTC offset to expose hidden dependencies on the session time zone."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny stages, so large buffers and the JVM's optimising compiler only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "10",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("barflow-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths on small inputs: split large groups and disable broadcast joins."""
    settings = {
        MIN_ROWS_SETTING: "25",
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the sample dataset with the smallest scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of small tables containing edge-case rows."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory whose tables are empty, except for one row in `stored_models`."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        write_table(
            data_dir, table, [(1, 0, 0.5, [], None)] if table == "stored_models" else []
        )
    return str(data_dir)
