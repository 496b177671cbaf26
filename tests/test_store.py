"""Tests for the table store and the shared checkpoint directory."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.compare import assert_same_rows
from tierscope.sources.store import Store, StoredTable
from tierscope.sources.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialized,
    get_checkpoint_dir,
)

COUNTS_TABLE = StoredTable("counts", "n bigint, day date", partition_by="day")
MONDAY = date(2025, 9, 1)
TUESDAY = date(2025, 9, 2)


def make_counts_df(spark, *rows):
    values = ", ".join(f"({n}L, DATE '{day}')" for n, day in rows)
    return spark.sql(f"SELECT * FROM VALUES {values} AS t (n, day)")


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, tmp_path)
    with seeded_store.commit() as txn:
        txn.append(COUNTS_TABLE, make_counts_df(spark, (1, MONDAY), (2, TUESDAY)))
        txn.notes["step"] = 1
    return seeded_store


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, store
):
    snapshot_df = store.read(COUNTS_TABLE)
    monday_files = store.read(COUNTS_TABLE, [MONDAY]).inputFiles()
    with store.commit() as txn:
        txn.replace(COUNTS_TABLE, make_counts_df(spark, (3, TUESDAY)), [TUESDAY])
    reopened_store = Store(spark, store.path)
    assert_same_rows(reopened_store.read(COUNTS_TABLE), [(1, MONDAY), (3, TUESDAY)])
    assert reopened_store.read(COUNTS_TABLE, [MONDAY]).inputFiles() == monday_files
    assert_same_rows(snapshot_df, [(1, MONDAY), (2, TUESDAY)])


def test_failed_transaction_is_rolled_back(spark, store):
    with pytest.raises(InterruptedError), store.commit() as txn:
        txn.replace(COUNTS_TABLE, make_counts_df(spark, (9, MONDAY)))
        txn.notes["step"] = 2
        raise InterruptedError
    for reader in (store, Store(spark, store.path)):
        assert reader.notes == {"step": 1}
        assert_same_rows(reader.read(COUNTS_TABLE), [(1, MONDAY), (2, TUESDAY)])


def test_conflicting_commit_is_rejected(spark, store):
    stale_writer = Store(spark, store.path)
    with store.commit() as txn:
        txn.notes["step"] = 2
    with pytest.raises(FileExistsError), stale_writer.commit() as txn:
        txn.notes["step"] = 3
    assert Store(spark, store.path).notes == {"step": 2}


def test_appends_are_compacted_once_and_old_folders_are_superseded(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tierscope.sources.store.APPENDS_BEFORE_COMPACTION", 3)
    assert store.superseded_folders(COUNTS_TABLE) == []
    for n in range(3, 9):
        with store.commit() as txn:
            txn.append(COUNTS_TABLE, make_counts_df(spark, (n, MONDAY)))
    assert_same_rows(
        store.read(COUNTS_TABLE),
        [(n, TUESDAY if n == 2 else MONDAY) for n in range(1, 9)],
    )
    assert len(store.folders(COUNTS_TABLE, [MONDAY])) == 3
    assert len(store.superseded_folders(COUNTS_TABLE)) == 6


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3)) as materialized_df:
        data_dir = Path(urlparse(materialized_df.inputFiles()[0]).path).parent
        assert data_dir.exists() and materialized_df.count() == 3
    assert not data_dir.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
