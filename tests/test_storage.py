"""Test that tables stay consistent across reruns, retries and partial writes."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from barflow.errors import MissingInputError, StorageError
from barflow.session import temporary_settings
from barflow.sources import batch_table
from barflow.sources.batch_table import BatchTable
from barflow.sources.scratch import materialize, get_shared_folder
from barflow.sources.tables import read_output, replace_table, create_summary_df
from tests.comparing import as_tuples

SCHEMA = "id bigint, value string"


def make_id_value_df(spark, values: dict[int, str]) -> DataFrame:
    return create_summary_df(spark, values.items(), SCHEMA).coalesce(1)


def make_failing_df(spark) -> DataFrame:
    return spark.range(8).selectExpr(
        "id", "if(id = 7, raise_error('the executor went away'), 'half') AS value"
    )


def test_rerun_overwrites_output_and_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    replace_table(make_id_value_df(spark, {1: "old", 2: "old"}), str(tmp_path))
    replace_table(read_output(spark, str(tmp_path)).where("id = 2"), str(tmp_path))
    assert as_tuples(read_output(spark, str(tmp_path))) == [(2, "old")]
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    def run_failing_write() -> None:
        with pytest.raises(PySparkException, match="went away"):
            replace_table(make_failing_df(spark), str(tmp_path))

    run_failing_write()
    with pytest.raises(MissingInputError, match="never written completely"):
        read_output(spark, str(tmp_path))
    replace_table(make_id_value_df(spark, {1: "whole"}), str(tmp_path))
    run_failing_write()
    assert as_tuples(read_output(spark, str(tmp_path))) == [(1, "whole")]


def test_tables_do_not_require_success_markers(spark, tmp_path):
    with temporary_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        replace_table(make_id_value_df(spark, {1: "whole"}), str(tmp_path / "replaced"))
        BatchTable(spark, str(tmp_path / "appended"), SCHEMA).write(
            make_id_value_df(spark, {1: "whole"})
        )
    assert not list(tmp_path.rglob("_SUCCESS"))
    assert [
        as_tuples(read_output(spark, str(table))) for table in tmp_path.iterdir()
    ] == [[(1, "whole")]] * 2


def test_upserts_replace_by_key_and_batch_retries_are_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.load_once(lambda: make_id_value_df(spark, {1: "loaded", 2: "loaded"}))
    table.load_once(pytest.fail)
    table.write(make_id_value_df(spark, {2: "first", 3: "first"}), 0)
    with pytest.raises(PySparkException, match="went away"):
        table.write(make_failing_df(spark), 1)
    table.write(make_id_value_df(spark, {3: "second"}), 1)
    table.write(make_id_value_df(spark, {3: "retried"}), 1)

    assert sorted(as_tuples(read_output(spark, str(tmp_path)))) == [
        (1, "loaded"),
        (2, "first"),
        (3, "second"),
    ]
    assert sorted(as_tuples(table.read(before=1))) == [
        (1, "loaded"),
        (2, "first"),
        (3, "first"),
    ]
    assert as_tuples(table.read(only=lambda df: df.where("id = 2"))) == [(2, "first")]


@pytest.mark.parametrize("n_batches", [0, 1, 2, 3])
def test_lookup_scans_and_filters_base_and_upserts_once(
    spark, tmp_path, monkeypatch, n_batches
):
    """The third batch triggers compaction of the earlier batches into a new base."""
    monkeypatch.setattr(batch_table, "FOLD_AFTER", 2)
    table = BatchTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.load_once(
        lambda: make_id_value_df(spark, dict.fromkeys([None, *range(6)], "loaded"))
    )
    for batch_id in range(n_batches):
        table.write(
            make_id_value_df(
                spark, {batch_id: str(batch_id), batch_id + 1: None, -1: str(batch_id)}
            )
        )

    row_filter = Mock(side_effect=lambda df: df.where("id IS DISTINCT FROM 2"))
    result_df = table.read(only=row_filter, is_lookup=True)
    assert (
        row_filter.call_count
        == result_df._jdf.queryExecution().optimizedPlan().collectLeaves().size()
        == 1
    )
    assert as_tuples(result_df.orderBy("id")) == as_tuples(
        table.read(only=row_filter).orderBy("id")
    )


@pytest.mark.parametrize("keys", [[], ["id"]])
def test_compaction_preserves_rows_and_deletes_only_current_writer_directories(
    spark, tmp_path, monkeypatch, keys
):
    monkeypatch.setattr(batch_table, "FOLD_AFTER", 2)
    monkeypatch.setattr(batch_table, "KEEP_FOLDED_SECONDS", 0)
    BatchTable(spark, str(tmp_path), SCHEMA, keys).write(
        make_id_value_df(spark, {0: "0"})
    )
    (previous_run_dir,) = tmp_path.glob("batch-*")

    table = BatchTable.open(spark, str(tmp_path))
    for batch_id in range(1, 8):
        table.write(make_id_value_df(spark, {batch_id // 2: str(batch_id)}))
    written_rows = [(batch_id // 2, str(batch_id)) for batch_id in range(8)]
    assert sorted(as_tuples(table.read())) == (
        list(dict(written_rows).items()) if keys else written_rows
    )
    assert previous_run_dir.exists()
    assert len(list(tmp_path.glob("batch-*"))) < 8


@pytest.mark.parametrize(("n_loaded", "is_rewritten"), [(5, True), (50_000, False)])
def test_upserts_are_compacted_into_base_above_size_ratio_threshold(
    spark, tmp_path, monkeypatch, n_loaded, is_rewritten
):
    monkeypatch.setattr(batch_table, "FOLD_AFTER", 2)
    monkeypatch.setattr(batch_table, "KEEP_FOLDED_SECONDS", 0)
    table, expected = BatchTable(spark, str(tmp_path), SCHEMA, ["id"]), dict.fromkeys(
        range(n_loaded), "loaded"
    )
    table.load_once(lambda: spark.range(n_loaded).selectExpr("id", "'loaded' AS value"))
    for batch_id in range(6):
        if batch_id == 4:
            with pytest.raises(PySparkException, match="went away"):
                table.write(make_failing_df(spark), batch_id)
            table = BatchTable.open(spark, str(tmp_path))
            table.load_once(pytest.fail)
            assert sorted(as_tuples(table.read(before=batch_id))) == sorted(
                expected.items()
            )
        changes = {batch_id // 2: str(batch_id), -1 - batch_id: "new"}
        table.write(make_id_value_df(spark, changes), batch_id)
        table.write(make_id_value_df(spark, {0: "retried"}), batch_id)
        assert dict(as_tuples(table.read_batch(batch_id))) == changes
        expected |= changes

    assert sorted(as_tuples(read_output(spark, str(tmp_path)))) == sorted(
        expected.items()
    )
    assert any("/base-" in file for file in table.read().inputFiles()) != is_rewritten


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(make_id_value_df(spark, {1: "kept"})).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_cluster_without_checkpoint_dir_raises_storage_error():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_temporary_settings_restores_original_config(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.barflow.unset": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "99"
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    assert spark.conf.get("spark.barflow.unset", None) is None
