from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col

from slopewise import Model, OutputFolder, load_model
from slopewise.frames import create_local_df
from slopewise.sinks import (
    KeyedTable,
    VersionedTable,
    keyed,
    save_models,
    scratch_folder,
    shared_folder,
    versioned,
)
from slopewise.sinks.folders import checkpoint
from tests.helpers import assert_rows

SCHEMA = "key int, value string"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "odd [name]*"), SCHEMA)


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


def test_missing_table_reads_as_empty_if_schema_is_known(spark, table):
    assert not table.exists() and table.read().count() == 0
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, table.path).read()


def test_upsert_and_replace_where_preserve_unmatched_rows(table, rows):
    table.upsert(rows((1, "a"), (2, "b"), (3, None)), "key")
    table.upsert(rows((2, "c"), (4, "a")), "key")
    assert_rows(table.read(), [(1, "a"), (2, "c"), (3, None), (4, "a")])
    table.replace_where(col("value") == "a", rows((5, "a")))
    assert_rows(table.read(), [(2, "c"), (3, None), (5, "a")])


def test_append_is_idempotent_per_version(table, rows):
    for version in (0, 1, 1):
        table.append(rows((version, "a")), version)
    assert_rows(table.read_appended(), [(0, "a"), (1, "a")])
    assert_rows(table.read_appended(before=1), [(0, "a")])


def test_last_write_wins_for_same_version(spark, table, rows):
    for attempt in range(12):
        VersionedTable(spark, table.path).append(rows((attempt, "a")), version=0)
        assert_rows(table.read_appended(), [(attempt, "a")])


def test_keyed_table_writes_only_changes_and_compacts_periodically(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(keyed, "CHANGES_PER_SNAPSHOT", 2)
    folder = OutputFolder(spark, str(tmp_path))
    expected = {}
    table = KeyedTable(folder, "table", SCHEMA, "key")
    for batch_id, key in enumerate([1, None, 1, 2, None, 3, 2, 4]):
        table.upsert(rows((99, "first attempt")), batch_id)
        previous_df = table.rows_for(rows((key, None)), before=batch_id)
        assert_rows(previous_df, [(key, expected[key])] if key in expected else [])
        expected[key] = str(batch_id)
        table.upsert(rows((key, expected[key])), batch_id)
        assert_rows(table.read(), expected.items())
    assert_rows(
        folder.table("table/changes").read_appended().select("value"),
        [("4",), ("5",), ("7",)],
    )


def test_keyed_table_rejects_existing_unkeyed_table(spark, tmp_path, rows):
    folder = OutputFolder(spark, str(tmp_path))
    folder.table("table").replace(rows((1, "a")))
    with pytest.raises(ValueError, match="plain table"):
        KeyedTable(folder, "table", SCHEMA, "key")


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.replace(rows((1, "a")))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(9).selectExpr(
                "int(id) AS key", "if(id < 8, 'b', raise_error('broken')) AS value"
            )
        )
    assert_rows(table.read(), [(1, "a")])


def test_writer_expires_only_its_own_snapshots(spark, table, rows, monkeypatch):
    monkeypatch.setattr(versioned, "KEPT_SNAPSHOTS", 1)
    VersionedTable(spark, table.path).replace(rows((0, "earlier run")))
    for key in (1, 2, 3):
        table.replace(rows((key, "this run")))
    assert len(list(Path(table.path).iterdir())) == 2
    assert_rows(table.read(before=3), [(0, "earlier run")])


def test_model_save_and_load_round_trip(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    model = Model((0.1, -1e300), (5e-324, 0.0), "momentum", 2, 7)
    save_models(folder, [(model, {"rate": 0.5})])
    assert load_model(folder, "momentum") == model
    with pytest.raises(LookupError):
        load_model(folder, "sgd")


def test_checkpoints_output_and_scratch_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert (
        checkpoint(spark.range(3)).count() == 3
        and set(checkpoint_dir.glob("*/rdd-*")) > existing_checkpoints
    )
    assert Path(OutputFolder(spark).path).parent == checkpoint_dir
    with scratch_folder(spark) as folder:
        spark.range(3).write.parquet(folder)
        assert Path(folder).parent == checkpoint_dir
    assert not Path(folder).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
