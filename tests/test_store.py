"""Tests for versioned table commits and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from boltgrid.sources.scratch import create_scratch_folder, scratch_scope, stage
from boltgrid.sources.store import Store, Table

NUMBERS = Table("numbers", {"id": "bigint", "tens": "int"}, partition_by=("tens",))


def numbers(spark, *bounds):
    return spark.range(*bounds, numPartitions=1).withColumn(
        "tens", F.floor(F.col("id") / 10)
    )


def ids(df):
    return sorted(row.id for row in df.collect())


def test_readers_have_snapshot_isolation(spark, store):
    with store.change("first") as txn:
        txn.replace(NUMBERS, numbers(spark, 3))
    snapshot_df = store.read(NUMBERS)
    with store.change("second") as txn:
        txn.replace(NUMBERS, numbers(spark, 20, 22))
        assert ids(txn.read(NUMBERS)) == [20, 21]
        assert ids(store.read(NUMBERS)) == [0, 1, 2]
    assert ids(store.read(NUMBERS)) == [20, 21]
    assert ids(snapshot_df) == [0, 1, 2]


def test_failed_transaction_commits_nothing_and_its_files_are_listed_as_retired(
    spark, store
):
    with store.change("first") as txn:
        txn.append(NUMBERS, numbers(spark, 2))
    with pytest.raises(OSError), store.change("second") as txn:
        txn.append(NUMBERS, numbers(spark, 5, 7))
        txn.progress["job"] = 1
        raise OSError
    assert ids(store.read(NUMBERS)) == [0, 1]
    assert store.current().progress == {}
    assert store.retired_folders() == txn.paths(NUMBERS)[1:]


def test_concurrent_write_conflict_raises_and_preserves_first_commit(spark, store):
    with pytest.raises(FileExistsError), store.change("slow") as slow_txn:
        slow_txn.create(NUMBERS)
        Store(spark, str(store.root)).publish("other", spark.range(1))
    assert store.current().table_names() == ["other"]


def test_replace_partitions_preserves_other_partitions_and_can_empty_a_partition(
    spark, store
):
    with store.change("fill") as txn:
        txn.replace(NUMBERS, numbers(spark, 8, 22))
    unaffected_files = [
        path for path in store.read(NUMBERS).inputFiles() if "tens=0" in path
    ]
    for _ in range(2):
        with store.change("patch") as txn:
            txn.replace_partitions(NUMBERS, [1, 2, 3], numbers(spark, 29, 31))
    assert ids(store.read(NUMBERS)) == [8, 9, 29, 30]
    assert set(unaffected_files) < set(store.read(NUMBERS).inputFiles())


def test_current_returns_latest_version_after_each_commit(store):
    for version in range(1, 20):
        with store.change(f"step {version}") as txn:
            txn.report = {"step": version}
        assert store.current().number == version
    assert [entry["step"] for entry in store.history()] == list(range(1, 20))


def test_append_rejects_schema_mismatch(spark, store):
    store.publish("numbers", spark.range(1))
    with pytest.raises(ValueError, match="other columns"), store.change(
        "append"
    ) as txn:
        txn.append(NUMBERS, numbers(spark, 1))


def test_reading_missing_table_raises_lookup_error(store):
    with pytest.raises(LookupError, match="no table numbers"):
        store.read(NUMBERS)


def test_write_preserves_session_config(spark, store):
    original_timestamp_type = spark.conf.get("spark.sql.parquet.outputTimestampType")
    store.publish("now", spark.range(1).select(F.current_timestamp().alias("now")))
    assert (
        spark.conf.get("spark.sql.parquet.outputTimestampType")
        == original_timestamp_type
    )


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "outside").removeprefix("file:"))
    with scratch_scope():
        staged_df = stage(spark.range(3))
        assert ids(staged_df) == [0, 1, 2]
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert staged_file.is_relative_to(checkpoint_dir.removeprefix("file:"))
    assert unscoped_dir.exists() and not staged_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "stage"
        )
