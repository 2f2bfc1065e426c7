"""Test batch job outputs, input validation and idempotency. All vendor data in this module is synthetic."""

import datetime as dt
import math
import random
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import year

from barflow.errors import EmptySplitError, MissingInputError, UnreadableTextError
from barflow.jobs import archive, chain, feature_table, prepare, settle, train
from barflow.operators.features import FEATURES
from barflow.plans import (
    archive_sql,
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    vendor,
    vendor_sql,
)
from barflow.plans.shared_sql import BARS, TRAINING_FEATURES
from barflow.schemas import BAR_KEY, BAR_NUMERIC_COLUMNS, EXTERNAL_COLUMN_NAMES
from barflow.session import temporary_settings
from barflow.sources.tables import read_bars, read_output, read_table, table_path
from tests import brute_force
from tests.comparing import as_pandas, as_tuples, assert_rows_equal, run_sql
from tests.odd_tables import DAY, FIRST_DAY, HEADER, HOUR, write_table

CLEAN_HEADER = "Date,Price,Open,High,Low,Volume,Change_Pct"
DOWNLOAD_CSV = f"""{HEADER}
01/02/2024,"1,873.40",1870,1880,1860,3.25M,-0.37%
12/29/2023,"1,880.25",1871,1881,1861,-,+1.20%
"""


def list_latest_run_files(output_dir: Path | str, suffix: str) -> list[Path]:
    return sorted(max(Path(output_dir).glob("run-*")).glob(f"part-*{suffix}"))


def test_prepare_writes_sorted_files_and_row_counts_reconcile(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "vendor_bars")
    prepare.prepare(spark, source, str(tmp_path), dt.date(2023, 10, 15))
    prepared = prepare.prepare(spark, source, str(tmp_path))

    splits = [
        pd.concat(map(pd.read_csv, list_latest_run_files(tmp_path / split, ".csv")))
        for split in ("training", "simulation")
    ]
    for split in splits:
        assert split.columns.tolist()[:7] == [
            "Date",
            "Price",
            "Open",
            "High",
            "Low",
            "Volume",
            "Change_Pct",
        ]
        assert split["Date"].is_monotonic_increasing
    assert splits[0]["Date"].max() < "2024-01-01" <= splits[1]["Date"].min()
    row_counts = [*map(len, splits), read_output(spark, prepared.rejected_dir).count()]
    assert row_counts == [
        prepared.n_training,
        prepared.n_simulation,
        prepared.n_rejected,
    ]
    assert sum(row_counts) == prepared.n_loaded == len(pd.read_parquet(source))
    assert read_bars(spark, prepared.training_dir).count() == prepared.n_training


def test_prepare_reads_csv_download(spark, tmp_path):
    (tmp_path / "42 index.csv").write_text(DOWNLOAD_CSV, encoding="utf-8-sig")
    prepared = prepare.prepare(
        spark, str(tmp_path / "42 index.csv"), str(tmp_path / "out"), strict=True
    )
    bars = read_bars(spark, prepared.simulation_dir).union(
        read_bars(spark, prepared.training_dir)
    )
    assert as_tuples(bars.select(*BAR_KEY, *BAR_NUMERIC_COLUMNS)) == [
        (42, dt.datetime(2024, 1, 2), 1873.4, 1870, 1880, 1860, 3_250_000, -0.37),
        (42, dt.datetime(2023, 12, 29), 1880.25, 1871, 1881, 1861, 0, 1.2),
    ]


def test_cleaned_files_without_ids_load_as_one_series_per_file(spark, tmp_path):
    for name in ("5.csv", "6.csv"):
        (tmp_path / name).write_text(
            "Date,Price,Open,High,Low,Volume,Change_Pct\n2024-01-01,10.5,10,11,9,0,\n"
        )
    bars = as_pandas(read_bars(spark, str(tmp_path)), "bar_id")
    assert sorted(zip(bars["series_id"], bars["price"])) == [(5, 10.5), (6, 10.5)]


def test_cleaned_files_are_read_by_column_name_and_bad_lines_are_quarantined(
    spark, tmp_path, caplog
):
    files = {
        "1.csv": "\ufeffDate,Open,High,Low,Price,Volume,Change_Pct\r\n2024-01-01,1,2,3,4,5e2,\r\n\r\n",
        "2.csv": 'Note,Change_Pct,Volume,Low,High,Open,"Price",Date\n"a, b",,500,3,2,1,"4",2024-01-01 00:00:00\n',
        "3.csv": f"{CLEAN_HEADER}\n2024-02-30,1,1,1,1,1,1\n2024-01-02,1,1,1,1,junk,1\n2024-01-03,1\n,1,1,1,1,1,1\n",
        "4.csv": "Date,Open\n2024-01-01,1\n",
    }
    (tmp_path / "files").mkdir()
    for name, text in files.items():
        (tmp_path / "files" / name).write_text(text)
    valid_rows = [
        (series_id, dt.datetime(2024, 1, 1), 4, 1, 2, 3, 500, None)
        for series_id in (1, 2)
    ]

    lines_df = prepare.load_cleaned_files(
        spark, str(tmp_path / "files"), str(tmp_path / "loaded")
    )
    quarantined = dict(
        as_tuples(
            lines_df.where("status <> 'ok' AND price IS NULL").select(
                "raw_text", "status"
            )
        )
    )
    assert quarantined == dict.fromkeys(files["3.csv"].split()[1:], "bad_cell") | {
        "2024-01-01,1": "bad_header"
    }
    for source in ("files", "loaded"):
        assert (
            sorted(
                as_tuples(
                    read_bars(spark, str(tmp_path / source)).select(
                        *BAR_KEY, *BAR_NUMERIC_COLUMNS
                    )
                )
            )
            == valid_rows
        )
    assert "{'bad_cell': 4, 'bad_header': 1, 'ok': 2}" in caplog.text
    with pytest.raises(UnreadableTextError, match="no bar has readable Date, Price"):
        read_bars(spark, str(tmp_path / "files" / "4.csv"))
    with pytest.raises(MissingInputError):
        prepare.load_cleaned_files(
            spark, str(tmp_path / "nowhere"), str(tmp_path / "loaded")
        )


def test_training_on_csv_split_across_partitions_matches_reference_model(
    spark, odd_dir, tmp_path
):
    bars = brute_force.read_bars(odd_dir).replace([math.inf, -math.inf], math.nan)
    csv_rows = bars.rename(columns=EXTERNAL_COLUMN_NAMES).assign(
        Date=bars["bar_ts"].dt.strftime("%F %T")
    )
    csv_rows[sorted(csv_rows.columns)].to_csv(tmp_path / "bars.csv", index=False)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "40k"}):
        result = train.train(
            spark, str(tmp_path / "bars.csv"), str(tmp_path / "models")
        )
    reference_model = brute_force.ReferenceLogisticRegression(
        brute_force.split_by_time(brute_force.build_labelled_bars(bars))[0]
    )
    assert result.model.coefficients == pytest.approx(
        reference_model.coefficients, rel=1e-6
    )


@pytest.mark.parametrize(
    ("text", "options", "error"),
    [
        (DOWNLOAD_CSV, {"split_date": dt.date(2030, 1, 1)}, EmptySplitError),
        (
            DOWNLOAD_CSV + "01/03/2024,closed,1,1,1,1K,1%\n",
            {"strict": True},
            UnreadableTextError,
        ),
        (None, {}, MissingInputError),
    ],
)
def test_prepare_writes_no_output_on_validation_failure(
    spark, tmp_path, text, options, error
):
    if text:
        (tmp_path / "bars.csv").write_text(text)
    with pytest.raises(error):
        prepare.prepare(
            spark, str(tmp_path / "bars.csv"), str(tmp_path / "out"), **options
        )
    assert not (tmp_path / "out").exists()


def test_malformed_downloads_load_idempotently_and_can_be_prepared(spark, tmp_path):
    downloads_dir = tmp_path / "downloads"
    lines_dir = str(tmp_path / "lines")
    downloads_dir.mkdir()
    for name, text in {
        "1.csv": DOWNLOAD_CSV + 'cut "off',
        "2.csv": "<html>",
        "3.csv": "",
    }.items():
        (downloads_dir / name).write_text(text)
    for _ in range(2):
        prepare.load_downloads(spark, str(downloads_dir), lines_dir)

    quarantine_df = (
        read_output(spark, lines_dir)
        .where("status <> 'ok'")
        .select("series_id", "line_no", "status", "raw_text")
    )
    assert sorted(as_tuples(quarantine_df)) == [
        (1, 4, "malformed", 'cut "off'),
        (2, 1, "bad_header", "<html>"),
        (3, 1, "bad_header", ""),
    ]
    assert prepare.prepare(spark, lines_dir, str(tmp_path / "prepared")).n_loaded == 2


def test_pipeline_predictions_match_reference_model_trained_on_earlier_bars(
    spark, odd_dir
):
    columns = f"row_id AS bar_id, series_id, bar_ts, {', '.join(BAR_NUMERIC_COLUMNS)}"
    bars = run_sql(
        odd_dir, f"WITH {vendor_sql.CLEANED} SELECT {columns} FROM delivered"
    ).to_pandas()
    is_training = bars["bar_ts"] < "2024-01-01"
    reference_model = brute_force.ReferenceLogisticRegression(
        brute_force.split_by_time(
            brute_force.build_labelled_bars(bars[is_training], ratio=True)
        )[0]
    )
    scoring_bars = brute_force.with_features(
        bars[~is_training].dropna(subset="price"), full=False, ratio=True
    )
    scoring_bars = scoring_bars.sort_values("bar_id")

    predictions = as_pandas(vendor.vendor_to_predictions(spark, odd_dir), "row_id")
    assert predictions.index.tolist() == scoring_bars["bar_id"].tolist()
    assert predictions["bar_date"].tolist() == scoring_bars["bar_ts"].dt.date.tolist()
    assert predictions["probability_1"].tolist() == pytest.approx(
        reference_model.probability(scoring_bars), abs=1e-9
    )


def test_pipeline_is_idempotent(spark, odd_dir, tmp_path):
    first_run, second_run = (
        chain.run_all(
            spark, table_path(odd_dir, "vendor_bars"), str(tmp_path)
        ).toArrow()
        for _ in "12"
    )
    assert_rows_equal(second_run, first_run)
    assert read_output(spark, str(tmp_path / "models")).count() == 1


def test_pipeline_rerun_applies_restated_bar(spark, odd_dir, tmp_path):
    initial_count = chain.run_all(
        spark, table_path(odd_dir, "vendor_bars"), str(tmp_path / "chain")
    ).count()
    rows = as_tuples(read_table(spark, odd_dir, "vendor_bars"))
    restated_row = (
        10**6,
        999,
        0,
        FIRST_DAY + 999 * DAY,
        "1/10/2024",
        "777.0",
        "1",
        "1",
        "1",
        "1K",
        "1%",
    )
    rerun_df = chain.run_all(
        spark,
        write_table(tmp_path, "vendor_bars", [*rows, restated_row]),
        str(tmp_path / "chain"),
    )
    assert rerun_df.count() == initial_count
    restated_df = rerun_df.where("series_id = 0 AND bar_time = '2024-01-10 00:00:00'")
    assert as_tuples(restated_df.select("message_id", "price")) == [(10**6, 777)]


def test_latest_predictions_include_every_series(spark, odd_dir, tmp_path):
    prices = [(1, 5.0), (1, None), (2, math.nan), (2, None)]
    bars = [
        (i, series_id, FIRST_DAY + i * DAY, *[price] * 6, FIRST_DAY)
        for i, (series_id, price) in enumerate(prices)
    ]
    write_table(tmp_path, "price_bars", bars)
    write_table(tmp_path, "stored_models", [(1, 0, 0.5, [], None)])
    latest_df = evaluation.latest_predictions(spark, str(tmp_path)).orderBy("series_id")
    assert as_tuples(latest_df.select("bar_id", "price", "prediction")) == [
        (0, 5, 1),
        (3, None, None),
    ]


@pytest.mark.usefixtures("at_scale")
def test_point_in_time_windows_skip_any_number_of_late_arriving_bars(spark, tmp_path):
    rng = random.Random(1)
    loads = [
        *((1, day, rng.randrange(500)) for day in rng.choices(range(250), k=400)),
        *((2, day, day if day < 25 or day > 200 else 900 - day) for day in range(230)),
        *((3, day, 5 * day) for day in range(60)),
        *((3, 30, hour) for hour in range(140, 290)),
    ]
    bars = [
        (
            bar_id,
            series_id,
            FIRST_DAY + day * DAY,
            *[rng.random()] * 6,
            FIRST_DAY + hour * HOUR,
        )
        for bar_id, (series_id, day, hour) in enumerate(loads)
    ]
    write_table(tmp_path, "price_bars", bars)
    expected = run_sql(str(tmp_path), features_sql.POINT_IN_TIME_TABLE)
    assert_rows_equal(
        features.point_in_time_training_set(spark, str(tmp_path)), expected
    )


@pytest.mark.usefixtures("at_scale")
def test_point_in_time_targets_apply_corrections_across_slice_boundaries(
    spark, tmp_path
):
    """Cover bars with more versions than fit in a slice, tied load timestamps, missing values and duplicate rows."""
    rng = random.Random(2)
    n_versions = {1: [1, 1, 2, 3, 1, 90, 70, 1] * 8, 2: [2, 1, 3, 1], 3: [80]}
    loads = [
        (
            series_id,
            FIRST_DAY + day * DAY,
            FIRST_DAY + day * DAY + rng.randrange(300) * HOUR,
        )
        for series_id, counts in n_versions.items()
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    values = (None, math.nan, math.inf, *map(float, range(12)))
    bars = [
        (bar_id, series_id, bar_ts, *rng.choices(values, k=6), loaded_at)
        for bar_id, (series_id, bar_ts, loaded_at) in enumerate(loads)
    ]
    write_table(tmp_path, "price_bars", bars + rng.sample(bars, 400))
    expected = run_sql(str(tmp_path), features_sql.POINT_IN_TIME_TABLE)
    assert_rows_equal(
        features.point_in_time_training_set(spark, str(tmp_path)), expected
    )


@pytest.mark.parametrize(
    ("series", "time", "loaded"),
    [(None, FIRST_DAY, FIRST_DAY), (1, None, FIRST_DAY), (1, FIRST_DAY, None)],
)
def test_point_in_time_raises_on_priced_bar_with_null_key_or_load_time(
    spark, tmp_path, series, time, loaded
):
    write_table(tmp_path, "price_bars", [(1, series, time, *[1.0] * 6, loaded)])
    with pytest.raises(PythonException):
        features.point_in_time_training_set(spark, str(tmp_path))


def test_in_place_compaction_writes_sorted_archive(spark, odd_dir, tmp_path):
    archive.compact(read_table(spark, odd_dir, "price_bars"), str(tmp_path))
    recompacted_df = archive.compact(read_bars(spark, str(tmp_path)), str(tmp_path))
    expected = run_sql(odd_dir, archive_sql.COMPACTED_BARS).drop(
        ["n_versions", "price_changed"]
    )
    assert_rows_equal(recompacted_df.select(expected.column_names), expected)
    written_bars = pd.concat(
        map(pd.read_parquet, list_latest_run_files(tmp_path, ".parquet"))
    )
    assert written_bars.set_index(list(BAR_KEY)).index.is_monotonic_increasing


def test_merge_is_idempotent_for_bars_and_rejected_rows(spark, odd_dir, tmp_path):
    vendor_rows = read_table(spark, odd_dir, "vendor_bars")
    bars = read_table(spark, odd_dir, "price_bars")
    for _ in range(2):
        archive.merge_downloads(vendor_rows, bars, str(tmp_path))
    expected = run_sql(odd_dir, vendor_sql.MERGED_ARCHIVE).drop(["outcome"])
    merged_df = read_bars(spark, str(tmp_path / "archive"))
    assert_rows_equal(merged_df.select(expected.column_names), expected)
    assert merged_df.select("bar_id").distinct().count() == expected.num_rows
    expected_rejects = run_sql(
        odd_dir, f"SELECT DISTINCT row_id FROM ({vendor_sql.REJECTED_CELLS})"
    )
    assert_rows_equal(
        read_output(spark, str(tmp_path / "rejected")).select("row_id"),
        expected_rejects,
    )


def test_training_table_is_written_with_feature_list(spark, odd_dir, tmp_path):
    feature_table.write_training_table(
        read_table(spark, odd_dir, "price_bars"), str(tmp_path)
    )
    (feature_list_path,) = tmp_path.glob(f"*/{feature_table.FEATURE_LIST_FILE}")
    assert tuple(pd.read_json(feature_list_path, typ="series")) == FEATURES


def test_incremental_refresh_matches_full_rebuild(spark, odd_dir, tmp_path):
    for _ in range(2):
        feature_table.refresh(
            read_table(spark, odd_dir, "price_bars"), str(tmp_path), dt.date(2024, 3, 1)
        )
    expected = run_sql(
        odd_dir,
        f"WITH {BARS} SELECT bar_id, series_id, {TRAINING_FEATURES}, target FROM rolled",
    )
    assert_rows_equal(read_output(spark, str(tmp_path)).drop("outcome"), expected)


def test_subsequent_run_resolves_pending_predictions(spark, odd_dir, tmp_path):
    prediction_log = read_table(spark, odd_dir, "prediction_log")
    bars = read_table(spark, odd_dir, "price_bars")
    n_pending = (
        settle.resolve_outcomes(
            prediction_log, bars.where(year("bar_ts") < 2024), str(tmp_path)
        )
        .where("hit IS NULL")
        .count()
    )
    outcomes = settle.resolve_outcomes(prediction_log, bars, str(tmp_path))
    assert outcomes.where("hit IS NULL").count() < n_pending
    assert_rows_equal(outcomes, run_sql(odd_dir, evaluation_sql.LABELLED_PREDICTIONS))
