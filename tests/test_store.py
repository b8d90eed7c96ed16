"""Test the table store's guarantees: commits are atomic and committed files are retained."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tillhouse.concurrency import map_concurrently
from tillhouse.settings import MissingSetting
from tillhouse.sources.scratch import materialize, get_shared_folder, temporary_steps
from tillhouse.sources.store import ConcurrentChange, TableFiles, TableStore


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def count_table_rows(snapshot):
    return {name: snapshot.read(name).count() for name in snapshot.tables}


def test_multi_table_commit_is_atomic_with_snapshot_isolation(spark, store):
    store.replace("left", spark.range(1))
    old_snapshot, txn = store.current(), store.begin()
    txn.replace("left", spark.range(2))
    txn.append("right", spark.range(3))
    txn.append("right", spark.range(4))
    assert count_table_rows(store.current()) == {"left": 1}
    txn.commit()
    assert count_table_rows(store.current()) == {"left": 2, "right": 7}
    assert count_table_rows(old_snapshot) == {"left": 1}


def test_second_of_two_concurrent_writers_fails(spark, store):
    first_txn = store.begin()
    second_txn = store.begin()
    first_txn.replace("table", spark.range(1))
    second_txn.replace("table", spark.range(2))
    first_txn.commit()
    with pytest.raises(ConcurrentChange):
        second_txn.commit()
    assert count_table_rows(store.current()) == {"table": 1}


def test_discard_removes_only_files_written_by_transaction(spark, store, tmp_path):
    store.replace("table", spark.range(1))
    (tmp_path / "a store" / "notes.txt").write_text("kept")
    txn = store.begin()
    txn.replace("table", spark.range(2))
    txn.discard()
    assert count_table_rows(store.current()) == {"table": 1}
    assert store.unused_folders() == []
    assert (tmp_path / "a store" / "notes.txt").exists()


def test_unused_folders_are_listed_but_not_deleted(spark, store):
    store.replace("kept", spark.range(1))
    store.replace("changed", spark.range(2))
    store.replace("changed", spark.range(3))
    (unused_uri,) = store.unused_folders()
    assert Path(urlparse(unused_uri).path).name.startswith("2-")
    assert Path(urlparse(unused_uri).path).is_dir()
    assert store.unused_folders(keep_versions=2) == []


def test_split_by_keys_does_not_drop_or_duplicate_rows(spark, store):
    df = spark.range(8, numPartitions=4)
    keys_df = spark.range(1)
    txn = store.begin()
    partitioned_path = txn.new_folder("nested").location
    df.selectExpr("id", "id % 2 AS half").write.parquet(
        partitioned_path, partitionBy="half"
    )

    def count_split_rows(table_files):
        return [split.read(spark).count() for split in table_files.split_by(keys_df)]

    assert count_split_rows(txn.write("flat", df)) == [2, 6]
    assert count_split_rows(TableFiles("id bigint", (partitioned_path,))) == [8, 0]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_job_cleans_up_only_its_own_intermediate_tables(spark):
    existing_df = materialize(spark.range(3))
    with temporary_steps(spark):
        job_dfs = map_concurrently(
            spark, lambda size: materialize(spark.range(size)), [1, 2]
        )
        files = [
            Path(urlparse(uri).path)
            for df in job_dfs.values()
            for uri in df.inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert (existing_df.count(), materialize(spark.range(4)).count()) == (3, 4)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSetting, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    counts = map_concurrently(spark, lambda n: spark.range(2 * n).count(), range(12))
    assert list(counts.items()) == [(n, 2 * n) for n in range(12)]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0, 2])
