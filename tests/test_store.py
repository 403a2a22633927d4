"""Tests for atomic multi-table publishing and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc

from settlebook.sources.scratch import scratch_tables, get_checkpoint_dir, write_output
from settlebook.sources.store import TableStore


def ids(df):
    return sorted(row.id for row in df.collect())


def test_publish_commits_changes_atomically(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("left", spark.range(2))
    store.append("right", spark.range(3))
    assert "left" not in TableStore(spark, str(tmp_path))
    store.publish()
    reader = TableStore(spark, str(tmp_path))
    assert (ids(reader.read("left")), ids(reader.read("right"))) == ([0, 1], [0, 1, 2])


def test_reader_keeps_snapshot_until_refreshed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("numbers", spark.range(2))
    store.publish()
    reader = TableStore(spark, str(tmp_path))
    store.replace("numbers", spark.range(5, 6))
    for _ in range(10):
        store.publish()
    assert ids(reader.read("numbers")) == [0, 1]
    reader.catch_up()
    assert (reader.version, ids(reader.read("numbers"))) == (11, [5])


def test_partial_replace_preserves_other_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    parity = col("id") % 2
    store.append("numbers", spark.range(4), parity)
    even_partition_dirs = store.folders("numbers", ["0"])
    store.replace("numbers", spark.range(7, 8), parity, only=["1"])
    assert ids(store.read("numbers")) == [0, 2, 7]
    assert store.folders("numbers", ["0"]) == even_partition_dirs


def test_publish_rejects_second_concurrent_writer(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.notes["writer"], second_writer.notes["writer"] = "first", "second"
    first_writer.publish()
    with pytest.raises(FileExistsError):
        second_writer.publish()
    assert TableStore(spark, str(tmp_path)).notes == {"writer": "first"}


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.declare("numbers", "id int")
    with pytest.raises(TypeError, match="id int"):
        store.append("numbers", spark.range(1))


def test_store_is_readable_after_moving_root_dir(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/here")
    store.append("numbers", spark.range(2))
    store.publish()
    (tmp_path / "here").rename(tmp_path / "there")
    assert ids(TableStore(spark, f"{tmp_path}/there").read("numbers")) == [0, 1]


def test_write_output_preserves_previous_runs(spark, tmp_path):
    first_run_df = write_output(spark.range(2), str(tmp_path), "report")
    second_run_df = write_output(spark.range(5, 6), str(tmp_path), "report")
    assert (ids(first_run_df), ids(second_run_df)) == ([0, 1], [5])
    all_runs_df = spark.read.parquet(f"{tmp_path}/report").orderBy(desc("run"), "id")
    assert [row.id for row in all_runs_df.collect()] == [5, 0, 1]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch_tables(spark) as materialize:
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file://"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
