"""Test that randomized and approximate results are reproducible and within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from barflow.models.bootstrap import accuracy_interval
from barflow.operators.features import FEATURES
from barflow.operators.splits import assign_random_split
from barflow.plans import archive, evaluation, evaluation_sql, features
from barflow.sources.tables import read_table
from tests import brute_force
from tests.comparing import as_pandas, as_tuples, assert_rows_equal, run_sql


def test_random_split_is_proportional_per_series_and_year(spark, odd_dir):
    splits = as_pandas(archive.random_split(spark, odd_dir), "bar_id")
    is_test = splits["split"] == "test"
    for _, group in [
        (None, is_test),
        *is_test.groupby(splits["series_id"]),
        *is_test.groupby(splits["bar_ts"].dt.year),
    ]:
        assert group.sum() == pytest.approx(
            len(group) / 5, abs=1.5 * math.sqrt(len(group))
        )


def test_random_split_depends_on_seed_not_partitioning(spark, odd_dir):
    bars = read_table(spark, odd_dir, "price_bars")
    splits = as_pandas(archive.random_split(spark, odd_dir), "bar_id")["split"]
    repartitioned_df = bars.repartition(3).withColumns(
        {
            "same": assign_random_split("bar_id"),
            "other": assign_random_split("bar_id", seed=1),
        }
    )
    rerun_splits = as_pandas(repartitioned_df, "bar_id")
    assert (
        rerun_splits["same"].tolist()
        == splits.tolist()
        != rerun_splits["other"].tolist()
    )


def test_approx_split_time_holds_out_about_20_percent(spark, odd_dir):
    timestamps = pd.read_parquet(f"{odd_dir}/index_ticks.parquet")[
        "tick_ts"
    ].dt.tz_localize(None)
    ((n_ticks, cutoff, n_train, n_test),) = as_tuples(
        archive.approx_split_time(spark, odd_dir)
    )
    assert (timestamps == cutoff).any()
    assert (n_ticks, n_train, n_test) == (
        len(timestamps),
        (timestamps <= cutoff).sum(),
        (timestamps > cutoff).sum(),
    )
    assert n_train >= 0.799 * n_ticks - 1
    assert (timestamps < cutoff).sum() <= 0.801 * n_ticks + 1


def test_approx_split_time_handles_empty_input(spark, empty_dir):
    assert as_tuples(archive.approx_split_time(spark, empty_dir)) == [(0, None, 0, 0)]


def test_approx_quantiles_are_within_rank_error_bound(spark, odd_dir):
    estimates = as_pandas(
        features.approx_feature_quantiles(spark, odd_dir),
        ["feature", "bar_year", "pct"],
    )
    bars = brute_force.with_features(brute_force.read_bars(odd_dir))
    assert len(estimates) == len(FEATURES) * 2 * 7
    for (feature, year, pct), (n_values, estimate) in estimates.iterrows():
        values = np.sort(bars.loc[bars["bar_ts"].dt.year == year, feature].dropna())
        ranks = (
            math.floor((pct / 100 - 0.001) * len(values)),
            math.ceil((pct / 100 + 0.001) * len(values)) + 1,
        )
        lower_bound, upper_bound = values[np.clip(ranks, 1, len(values)) - 1]
        assert n_values == len(values)
        assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


def test_accuracy_interval_matches_reference_cluster_bootstrap(spark, sample_dir):
    intervals = as_pandas(
        evaluation.bootstrap_accuracy_interval(spark, sample_dir), "deployment"
    )
    outcomes = run_sql(
        sample_dir, f"WITH {evaluation_sql.OUTCOMES} FROM classes"
    ).to_pandas()
    assert set(intervals.index) == set(outcomes["deployment"])
    for deployment, group in outcomes.groupby("deployment"):
        n_correct, n_total = (
            group.groupby("series_id")["hit"].agg(["sum", "count"]).to_numpy().T
        )
        sample_indices = np.random.default_rng(0).integers(
            len(n_total), size=(50_000, len(n_total))
        )
        bootstrap_accuracies = n_correct[sample_indices].sum(axis=1) / n_total[
            sample_indices
        ].sum(axis=1)
        bounds = np.percentile(
            bootstrap_accuracies, [0.5, 6, 94, 99.5], method="inverted_cdf"
        )

        interval = intervals.loc[deployment]
        assert interval.tolist()[:3] == pytest.approx(
            [len(group), len(n_total), group["hit"].mean()]
        )
        assert bounds[0] <= interval["lower_bound"] <= bounds[1]
        assert bounds[2] <= interval["upper_bound"] <= bounds[3]
        assert interval["beats_chance"] == (interval["lower_bound"] > 0.5)


def test_accuracy_interval_is_deterministic_and_binomial_for_single_prediction_series(
    spark,
):
    outcomes = spark.range(10_000).selectExpr(
        "'amber' AS deployment",
        "id AS series_id",
        "1 AS prediction",
        "int(id % 10 < 6) AS target",
    )
    interval = accuracy_interval(outcomes, "deployment").toArrow()
    margin = 1.96 * math.sqrt(0.6 * 0.4 / 10_000)
    bounds = (
        as_pandas(interval, "deployment")
        .loc["amber", ["lower_bound", "upper_bound"]]
        .tolist()
    )
    assert bounds == pytest.approx([0.6 - margin, 0.6 + margin], abs=0.001)
    assert_rows_equal(
        accuracy_interval(outcomes.repartition(3), "deployment"), interval
    )
