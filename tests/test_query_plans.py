"""Check physical plans for column pruning, predicate pushdown, shuffles and JVM-only execution."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from barflow.operators.cleaning import get_valid_rows, parse_vendor_rows
from barflow.operators.messages import decode_messages
from barflow.operators.point_in_time import compute_point_in_time_features
from barflow.operators.restating import filter_near_changes
from barflow.plans import evaluation, features, market
from barflow.sources.tables import read_table

pytestmark = pytest.mark.usefixtures("at_scale")


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\n.*\nArguments: (.*)", plan, re.MULTILINE)


def test_serving_features_shuffle_once_by_slice_and_prune_columns(spark, odd_dir):
    plan = get_physical_plan(features.serving_features(spark, odd_dir))
    (shuffle,) = find_shuffles(plan)
    assert "_slice" in shuffle
    assert len(re.findall(r"^\(\d+\) Window$", plan, re.MULTILINE)) == 1
    assert "open_price" not in plan


def test_long_series_features_shuffle_only_slice_counts_to_single_partition(
    spark, odd_dir
):
    plan = get_physical_plan(features.long_series_features(spark, odd_dir))
    (shuffle_input,) = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: SinglePartition", plan
    )
    assert re.findall(r"(\w+)#", shuffle_input) == ["_slice", "count"]


def test_point_in_time_features_avoid_materialization_and_joins_for_short_series(
    spark, odd_dir
):
    bars = read_table(spark, odd_dir, "price_bars").where("series_id IN (3, 4, 5)")
    features_df = compute_point_in_time_features(bars)
    plan = get_physical_plan(features_df)
    assert features_df.inputFiles() == bars.inputFiles()
    assert "Join" not in plan
    # One shuffle selects the bar versions. The window functions and Python UDF share the second shuffle and its sort.
    assert len(find_shuffles(plan)) == 2
    assert len(re.findall(r"Sort\n.*\nArguments: \[bundle", plan)) == 1


def test_point_in_time_targets_use_broadcast_joins_for_long_series(spark, odd_dir):
    plan = get_physical_plan(
        compute_point_in_time_features(read_table(spark, odd_dir, "price_bars"))
    )
    bar_join_strategies = re.findall(
        r"^\(\d+\) (\w+Join)\nLeft keys .*\btime#", plan, re.MULTILINE
    )
    assert set(bar_join_strategies) == {"BroadcastHashJoin"}


def test_cleaning_and_decoding_avoid_shuffles_and_python_udfs(spark, odd_dir):
    cleaning_plan = get_physical_plan(
        get_valid_rows(parse_vendor_rows(read_table(spark, odd_dir, "vendor_bars")))
    )
    decoding_plan = get_physical_plan(
        decode_messages(read_table(spark, odd_dir, "feed_messages")).where(
            "fault IS NULL"
        )
    )
    assert not find_shuffles(cleaning_plan + decoding_plan)
    assert "Python" not in cleaning_plan + decoding_plan
    # Expect one typed parse and one fallback parse; the filter must not duplicate either.
    assert decoding_plan.count("from_json") == 2


def test_outcome_lookup_avoids_pairwise_joins_and_pushes_down_timestamp_filter(
    spark, odd_dir
):
    plan = get_physical_plan(evaluation.classification_report(spark, odd_dir))
    assert not re.search("Cartesian|NestedLoop|SortMergeJoin", plan)
    assert re.search(r"PushedFilters: .*GreaterThan\(bar_ts", plan)


def test_rank_limits_apply_before_the_shuffle(spark, odd_dir):
    bars = read_table(spark, odd_dir, "price_bars")
    rank_limited_dfs = (
        market.momentum_leaders(spark, odd_dir),
        evaluation.latest_predictions(spark, odd_dir),
        filter_near_changes(bars, bars.where("bar_id = 1"), "bar_id"),
    )
    for df in rank_limited_dfs:
        assert re.search(
            r"WindowGroupLimit\n.*\nArguments: .*Partial", get_physical_plan(df)
        )
