"""Test sliced windows, joins and ranks against unsliced equivalents, and check that slicing limits data skew."""

import math

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, last

from barflow.functions.numbers import log_bucket
from barflow.operators.joins import join_nearest, join_lookup
from barflow.operators.ordered import (
    OrderedRows,
    running_last,
    running_max,
    running_sum,
)
from barflow.operators.ranks import Ranking
from barflow.operators.slices import SLICE, WindowBounds, get_rows_per_slice
from barflow.operators.smoothing import exponential_averages
from barflow.operators.splits import with_holdout
from barflow.plans.market_sql import EXPONENTIAL_AVERAGES
from barflow.session import temporary_settings
from barflow.sources.tables import read_table, create_summary_df
from tests.comparing import as_tuples, assert_rows_equal, run_sql

pytestmark = pytest.mark.usefixtures("at_scale")

ORDER_COLUMNS = ("time", "id")
N_ROWS = 3_000


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return skewed data: two hot keys (one null), many small groups, half the rows tied on time, and sparse `rare`."""
    return spark.range(N_ROWS).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key",
        "timestamp_seconds(if(id % 2 = 0, 0, hash(id) % 500)) AS time",
        "bigint(hash(id, 1) % 100) AS value",
        "if(id % 401 = 0, id, NULL) AS rare",
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    "reach", [WindowBounds(1, 0), WindowBounds(19, 1), WindowBounds(0, 60)]
)
def test_rolling_matches_native_window(rows, keys, reach):
    def build_columns(window):
        return {
            "total": F.sum("value").over(window.rowsBetween(-reach.before, reach.after))
        }

    sliced = OrderedRows.rolling(rows, keys, ORDER_COLUMNS, reach, build_columns)
    assert sliced.slices.cuts
    assert_rows_equal(
        sliced.to_frame(),
        rows.withColumns(
            build_columns(Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS))
        ),
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_carry_across_slices_including_all_null_slices(rows, keys):
    sliced = (
        OrderedRows.of(rows, keys, ORDER_COLUMNS)
        .running(latest=running_last("rare", with_current_row=False))
        .running(total=running_sum("value"), peak=running_max("rare"))
        .numbered("position", "size", counted_in=rows)
    )
    window = Window.partitionBy(*keys).orderBy(*ORDER_COLUMNS)
    expected_df = rows.select(
        "*",
        last("rare", ignorenulls=True)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("latest"),
        F.sum("value").over(window).alias("total"),
        F.max("rare").over(window).alias("peak"),
        count("*").over(window).alias("position"),
        count("*").over(Window.partitionBy(*keys)).alias("size"),
    )
    assert_rows_equal(sliced.to_frame(), expected_df)


def test_slice_size_is_bounded_despite_tied_timestamps(spark, rows):
    slice_sizes = (
        OrderedRows.of(rows, ["key"], ORDER_COLUMNS).rows.groupBy("key", SLICE).count()
    )
    assert (
        slice_sizes.agg(F.max("count")).first()[0]
        < 2 * get_rows_per_slice(spark, N_ROWS)
        < N_ROWS / 20
    )


def test_small_groups_are_not_sliced(rows):
    assert not OrderedRows.of(
        rows.where("key <> 'hot'"), ["key"], ORDER_COLUMNS
    ).slices.cuts


def test_rank_selection_handles_ties_and_extreme_values(rows):
    values_df = rows.selectExpr(
        "CASE id % 4 WHEN 0 THEN value * 1e307 WHEN 1 THEN value / 1e4 ELSE 0 END AS value",
        "id",
    )
    sorted_rows = sorted(as_tuples(values_df))
    ranks = [*range(1, N_ROWS, 97), N_ROWS]
    selected_keys = Ranking(values_df, ("value", "id"), log_bucket("value")).keys_at(
        ranks
    )
    assert [(key["value"], key["id"]) for key in selected_keys] == [
        sorted_rows[rank - 1] for rank in ranks
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 15, 16, N_ROWS])
def test_holdout_is_latest_20_percent_rounded_up(rows, n_rows):
    splits = as_tuples(
        with_holdout(rows.where(f"id < {n_rows}"), ORDER_COLUMNS)
        .orderBy(*ORDER_COLUMNS)
        .select("split")
    )
    n_test = math.ceil(n_rows / 5)
    assert splits == [("train",)] * (n_rows - n_test) + [("test",)] * n_test


@pytest.mark.parametrize("partitions", [200, 5_000, 20_000, 200_000])
def test_large_table_slice_size_does_not_exceed_average_partition_size(
    spark, partitions
):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert get_rows_per_slice(spark, 10**12) <= 10**12 / partitions


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, how):
    lookup_df = create_summary_df(
        spark, [("hot", 1), ("7", 2), ("absent", 3)], "key string, extra int"
    )
    assert_rows_equal(
        join_lookup(rows, lookup_df, ["key"], how), rows.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    ("side", "expected"),
    [("before", [None, None, 2, 2, 3]), ("after", [1, 3, 3, None, None])],
)
def test_join_nearest_excludes_exact_matches_and_breaks_ties_by_id(
    spark, side, expected
):
    right_df = create_summary_df(
        spark, [(1, 10), (2, 10), (3, 20), (4, None)], "id bigint, time timestamp"
    )
    left_df = create_summary_df(
        spark, enumerate([5, 10, 15, 20, 25, None]), "id bigint, time timestamp"
    )
    joined_df = join_nearest(
        left_df, ORDER_COLUMNS, right_df, ORDER_COLUMNS, values=["id"], side=side
    )
    assert [
        match_id
        for (match_id,) in as_tuples(joined_df.orderBy("id").select("nearest.id"))
    ] == [*expected, None]


def test_exponential_averages_continue_across_arrow_batches(spark, odd_dir):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        ema_df = exponential_averages(read_table(spark, odd_dir, "price_bars"))
        assert_rows_equal(ema_df, run_sql(odd_dir, EXPONENTIAL_AVERAGES))
