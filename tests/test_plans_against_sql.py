"""Test every plan that can be expressed in SQL against its reference query in DuckDB."""

import pytest

from barflow.plans import (
    archive,
    archive_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    feed,
    feed_sql,
    market,
    market_sql,
    vendor,
    vendor_sql,
)
from tests.comparing import assert_rows_equal, run_sql

SQL_BY_PLAN = {
    vendor.load_vendor_files: vendor_sql.DOWNLOAD_LINES,
    vendor.prepare_bars: vendor_sql.PREPARED_BARS,
    vendor.vendor_rejects: vendor_sql.REJECTED_CELLS,
    vendor.vendor_quality_report: vendor_sql.QUALITY_BY_MONTH,
    vendor.vendor_delivery_gate: vendor_sql.DELIVERY_VERDICTS,
    vendor.compare_volume_rules: vendor_sql.VOLUME_RULE_COMPARISON,
    vendor.merge_vendor_bars: vendor_sql.MERGED_ARCHIVE,
    vendor.vendor_price_revisions: vendor_sql.PRICE_REVISIONS,
    archive.compact_bar_table: archive_sql.COMPACTED_BARS,
    archive.bar_consistency_check: archive_sql.BAR_VALIDATION_ERRORS,
    archive.missing_trading_days: archive_sql.GAPS,
    archive.series_coverage: archive_sql.COVERAGE,
    archive.latest_bar_per_series: archive_sql.LATEST_BARS,
    archive.index_daily_bars: archive_sql.DAILY_INDEX_BARS,
    archive.chronological_split: archive_sql.CHRONOLOGICAL_SPLITS,
    features.training_features: features_sql.TRAINING_TABLE,
    features.point_in_time_training_set: features_sql.POINT_IN_TIME_TABLE,
    features.serving_features: features_sql.SERVING_TABLE,
    features.long_series_features: features_sql.TICK_FEATURES,
    features.refresh_features: features_sql.REFRESHED_FEATURES,
    features.train_serve_skew: features_sql.SERVING_SKEW,
    features.feature_profile: features_sql.FEATURE_PROFILE,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    features.label_balance: features_sql.LABEL_BALANCE,
    market.sma_crossovers: market_sql.CROSSOVERS,
    market.momentum_leaders: market_sql.MOMENTUM_LEADERS,
    market.sector_breadth: market_sql.SECTOR_BREADTH,
    market.momentum_against_index: market_sql.MOMENTUM_AGAINST_INDEX,
    market.exponential_averages: market_sql.EXPONENTIAL_AVERAGES,
    evaluation.batch_score_bars: evaluation_sql.ARCHIVE_SCORES,
    evaluation.latest_predictions: evaluation_sql.LATEST_MODEL_SCORES,
    evaluation.backfill_predictions: evaluation_sql.COMPLETED_HISTORY,
    evaluation.compare_stored_models: evaluation_sql.MODEL_COMPARISON,
    evaluation.settle_predictions: evaluation_sql.LABELLED_PREDICTIONS,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT,
    evaluation.monthly_accuracy: evaluation_sql.MONTHLY_ACCURACY,
    evaluation.rolling_hit_rate: evaluation_sql.HIT_RATES,
    evaluation.calibration_bins: evaluation_sql.CALIBRATION_BINS,
    evaluation.roc_auc: evaluation_sql.ROC_AUC,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP,
    evaluation.signal_returns: evaluation_sql.SIGNAL_RETURNS,
    feed.feed_schema_audit: feed_sql.SCHEMA_AUDIT,
    feed.feed_archive_reconciliation: feed_sql.RECONCILIATION,
    feed.stream_decode_bars: feed_sql.DECODED_MESSAGES,
    feed.stream_rejects: feed_sql.REJECTED_MESSAGES,
    feed.stream_drop_replays: feed_sql.FIRST_ARRIVALS,
    feed.stream_weekly_bars: feed_sql.WEEKLY_BARS,
    feed.stream_upsert_bars: feed_sql.UPSERTED_ARCHIVE,
    feed.stream_feed_silences: feed_sql.SESSIONS,
    feed.stream_training_rows: feed_sql.TRAINING_ROWS,
    feed.stream_features_warm_start: feed_sql.WARM_FEATURES,
    feed.stream_restate_features: feed_sql.RESTATED_FEATURES,
    feed.stream_score_bars: feed_sql.LIVE_SCORES,
    feed.stream_score_newest_per_batch: feed_sql.DAILY_SNAPSHOT_SCORES,
    feed.stream_model_rollover: feed_sql.ROLLOVER_SCORES,
    feed.stream_live_accuracy: feed_sql.DAILY_ACCURACY,
    feed.stream_score_keyless_feed: feed_sql.TICK_SCORES,
}

BATCH_PLANS = [plan for plan in SQL_BY_PLAN if not plan.__name__.startswith("stream_")]
# Exclude `prepare_bars`, which rejects empty input.
EMPTY_INPUT_PLANS = [plan for plan in SQL_BY_PLAN if plan is not vendor.prepare_bars]


@pytest.mark.parametrize("plan", SQL_BY_PLAN)
def test_plan_matches_sql_on_sample_tables(spark, sample_dir, plan):
    assert_rows_equal(plan(spark, sample_dir), run_sql(sample_dir, SQL_BY_PLAN[plan]))


@pytest.mark.usefixtures("at_scale")
@pytest.mark.parametrize("plan", BATCH_PLANS)
def test_plan_matches_sql_on_sliced_edge_case_tables(spark, odd_dir, plan):
    """Check batch plans only; `test_streaming` runs the streaming jobs on these tables, including stop and restart."""
    expected = run_sql(odd_dir, SQL_BY_PLAN[plan])
    assert expected.num_rows
    assert_rows_equal(plan(spark, odd_dir), expected)


@pytest.mark.parametrize("plan", EMPTY_INPUT_PLANS)
def test_plan_matches_sql_on_empty_tables(spark, empty_dir, plan):
    assert_rows_equal(plan(spark, empty_dir), run_sql(empty_dir, SQL_BY_PLAN[plan]))
