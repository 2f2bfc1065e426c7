"""Test each CLI stage, from a synthetic CSV download to live predictions."""

import logging
import math

import pytest

from barflow.cli import main
from barflow.sources.tables import read_output
from tests.comparing import assert_rows_equal
from tests.odd_tables import DAY, FIRST_DAY, HEADER


def test_live_and_batch_scoring_match_end_to_end(spark, tmp_path, caplog, capsys):
    lines = (
        f'{FIRST_DAY + day * DAY:%m/%d/%Y},"{6_000 + 50 * math.sin(day):,.2f}",1,2,1,,0.1%'
        for day in range(90)
    )
    (tmp_path / "index.csv").write_text("\n".join([HEADER, *reversed(list(lines))]))
    commands = [
        "prepare {0}/index.csv {0}/bars --strict",
        "train {0}/bars/training {0}/models",
        "publish {0}/bars/simulation {0}/topic",
        "score-live {0}/topic {0}/models {0}/live --catch-up --echo 1",
        "score {0}/bars/simulation {0}/models {0}/batch",
    ]
    with caplog.at_level(logging.INFO, "barflow"):
        assert [main(command.format(tmp_path).split()) for command in commands] == [
            0
        ] * len(commands)
    assert "loaded 90 rows: 61 training, 29 simulation, 0 rejected" in caplog.text
    assert "published 29 messages" in caplog.text
    assert "2024-01-29 00:00:00" in capsys.readouterr().out

    live_df, batch_df = (
        read_output(spark, f"{tmp_path}/{name}")
        for name in ("live/predictions", "batch")
    )
    score_columns = ("bar_time", "price", "prediction", "probability_1")
    assert_rows_equal(live_df.select(*score_columns), batch_df.select(*score_columns))


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("load {0}/vendor_files.parquet {1}", ""),
        ("merge {0}/vendor_bars.parquet {0}/price_bars.parquet {1}", "archive"),
        ("compact {0}/price_bars.parquet {1}", ""),
        ("refresh {0}/price_bars.parquet {1} 2024-03-01", ""),
        ("settle {0}/prediction_log.parquet {0}/price_bars.parquet {1}", ""),
        (
            "backfill {0}/prediction_log.parquet {0}/price_bars.parquet {0}/stored_models.parquet {1}",
            "",
        ),
        ("point-in-time {0}/price_bars.parquet {1}", ""),
        (
            "live accuracy {0}/feed_*.parquet {1} --models {0}/stored_models.parquet --catch-up",
            "daily_accuracy",
        ),
    ],
)
def test_recurring_jobs_write_output_tables(spark, odd_dir, tmp_path, command, table):
    assert main(command.format(odd_dir, tmp_path).split()) == 0
    assert not read_output(spark, str(tmp_path / table)).isEmpty()


def test_runs_plan_by_name(spark, odd_dir, tmp_path):
    assert (
        main(["run", "latest_bar_per_series", odd_dir, "--output", str(tmp_path)]) == 0
    )
    assert read_output(spark, str(tmp_path)).where("newest_overall").count() == 1


def test_missing_input_logs_error_and_returns_nonzero_exit_code(
    spark, tmp_path, caplog
):
    assert main(["publish", f"{tmp_path}/nowhere", f"{tmp_path}/topic"]) == 1
    assert "price bars not found" in caplog.text
