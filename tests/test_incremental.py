"""Tests that incremental loads produce the same tables regardless of batching, replays or interruptions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import DELIVERY_DATES
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import (
    GIB,
    append_parquet_file,
    ago,
    make_inventory_df,
    listed,
    make_access_log_df,
    make_log_row,
)
from tests.stops import stopped_at_commit
from tierscope.catalog import JOBS
from tierscope.plans.incremental import (
    object_table,
    read_counts,
    report_editions,
    state_history,
)
from tierscope.sources.store import Store
from tierscope.sources.tables import TableCatalog
from tierscope.specifications import load_specifications

SQL_SPECIFICATIONS = load_specifications()


@pytest.fixture
def tables(spark, awkward_dir):
    return TableCatalog(spark, awkward_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


@pytest.mark.parametrize(
    "job",
    [
        "inventory_delivery_upsert",
        "object_state_history",
        "daily_read_counts_upsert",
        "incremental_cost_report",
    ],
)
def test_job_resumes_after_interruption_and_rerun_is_noop(
    spark, awkward_dir, tmp_path, job
):
    with stopped_at_commit(2):
        JOBS[job](spark, awkward_dir, str(tmp_path))
    JOBS[job](spark, awkward_dir, str(tmp_path))
    files_before = sorted(tmp_path.rglob("*"))
    assert_matches_sql(
        JOBS[job](spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        SQL_SPECIFICATIONS[job],
    )
    assert sorted(tmp_path.rglob("*")) == files_before


@pytest.mark.parametrize(
    "job, reads",
    [
        ("daily_read_counts_upsert", "read_count"),
        ("incremental_cost_report", "op_count_7d"),
    ],
)
def test_rerun_skips_processed_files_and_merges_late_file_that_sorts_first(
    spark, tmp_path, job, reads
):
    def run_and_corrupt_input() -> int:
        count = JOBS[job](spark, str(tmp_path / "in"), str(tmp_path / "out")).first()[
            reads
        ]
        # Corrupt the input files, preserving size and mtime, so that any attempt to reread them fails.
        for path in tmp_path.glob("in/*/*.parquet"):
            file_stat = path.stat()
            path.write_bytes(bytes(file_stat.st_size))
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
        return count

    append_parquet_file(tmp_path / "in", "object_inventory", [listed("k", 900 * GIB)])
    for name in "mn":
        append_parquet_file(
            tmp_path / "in", "access_log", [make_log_row("k", log_file=name)]
        )
    assert [run_and_corrupt_input(), run_and_corrupt_input()] == [2, 2]
    append_parquet_file(
        tmp_path / "in",
        "access_log",
        [make_log_row("k", log_file="a"), make_log_row("k", log_file="m")],
    )
    assert run_and_corrupt_input() == 3


def test_merge_deliveries_is_order_independent_and_idempotent(
    tables, store, awkward_dir
):
    for batch_dates in [DELIVERY_DATES[2:], DELIVERY_DATES[:1], DELIVERY_DATES[1:3]]:
        object_table.merge_deliveries(store, tables.inventory, batch_dates)
    assert object_table.merged_deliveries(store) == DELIVERY_DATES
    assert_matches_sql(
        store.read(object_table.OBJECTS),
        awkward_dir,
        SQL_SPECIFICATIONS["inventory_delivery_upsert"],
    )


def test_log_file_is_counted_once_and_late_record_rewrites_only_its_week_partition(
    spark, store
):
    first_file_rows = [
        make_log_row("k", ago(40), log_file="1"),
        make_log_row("k", ago(2), log_file="1"),
    ]
    read_counts.merge_log_files(store, make_access_log_df(spark, *first_file_rows))
    partitions_before = set(store.folders(read_counts.READ_COUNTS))
    read_counts.merge_log_files(
        store,
        make_access_log_df(
            spark, *first_file_rows, make_log_row("k", ago(39.5), log_file="2")
        ),
    )
    expected = [
        ("k", ago(40).date(), 2, ago(40), ago(39.5)),
        ("k", ago(2).date(), 1, ago(2), ago(2)),
    ]
    assert_same_rows(read_counts.read_daily_counts(store), expected)
    assert len(partitions_before & set(store.folders(read_counts.READ_COUNTS))) == 1


def test_backlog_includes_files_that_sort_before_merged_files(spark, store):
    merged_row = make_log_row("k", log_file="m")
    read_counts.merge_backlog(store, make_access_log_df(spark, merged_row))
    new_rows = [
        make_log_row("k", log_file=f"{letter}{number}")
        for letter in "az"
        for number in range(800)
    ]
    assert (
        read_counts.merge_backlog(
            store, make_access_log_df(spark, merged_row, *new_rows), batches=2
        )
        .first()
        .read_count
        == 1_601
    )


def test_apply_delivery_preserves_closed_periods_and_rejects_out_of_order_delivery(
    spark, store
):
    first_date, second_date, skipped_date, last_date = DELIVERY_DATES
    sizes = {first_date: 1, second_date: 2, skipped_date: 2, last_date: 3}
    inventory_df = make_inventory_df(
        spark, *[listed("k", size, delivery_date=day) for day, size in sizes.items()]
    )
    for day in (first_date, second_date):
        state_history.apply_delivery(store, inventory_df, day)
    closed_partitions = store.folders(state_history.PERIODS, [second_date])
    for day in (last_date, second_date):
        state_history.apply_delivery(store, inventory_df, day)
    assert (
        closed_partitions
        and store.folders(state_history.PERIODS, [second_date]) == closed_partitions
    )
    history_df = state_history.read_history(store).select(
        "valid_from", "valid_to", "size"
    )
    assert_same_rows(
        history_df,
        [
            (first_date, second_date, 1),
            (second_date, last_date, 2),
            (last_date, None, 3),
        ],
    )
    with pytest.raises(ValueError, match="needs a new store"):
        state_history.apply_delivery(store, inventory_df, skipped_date)


def test_backfill_resumes_with_missing_snapshots(tables, store, awkward_dir):
    with stopped_at_commit(2):
        report_editions.backfill(store, tables.inventory, tables.log, per_pass=2)
    committed_partitions = store.folders(report_editions.REPORT_SNAPSHOTS)
    snapshots_df = report_editions.backfill(store, tables.inventory, tables.log)
    assert len(committed_partitions) == 2 and set(committed_partitions) < set(
        store.folders(report_editions.REPORT_SNAPSHOTS)
    )
    assert_matches_sql(
        snapshots_df, awkward_dir, SQL_SPECIFICATIONS["prefix_report_backfill"]
    )


def test_rerun_overwrites_only_target_snapshot(tables, store):
    original_df = report_editions.backfill(store, tables.inventory, tables.log)
    report_editions.publish_report_snapshots(
        store, tables.inventory, tables.log.limit(0), [DELIVERY_DATES[1]]
    )
    is_republished = F.col("as_of_date") == DELIVERY_DATES[1]
    zeroed_read_cols = {
        name: F.when(is_republished, 0).otherwise(F.col(name))
        for name in ("op_count_30d", "op_bytes_30d")
    }
    assert_same_rows(
        store.read(report_editions.REPORT_SNAPSHOTS),
        original_df.withColumns(zeroed_read_cols).collect(),
    )


def test_rerun_overwrites_rolled_forward_inventory(spark, store):
    inventory_df = make_inventory_df(spark, listed("kept"), listed("deleted"))
    object_table.publish_rolled_forward(store, inventory_df, make_access_log_df(spark))
    log_df = make_access_log_df(
        spark,
        make_log_row("deleted", operation="REST.DELETE.OBJECT"),
        make_log_row("new", operation="REST.PUT.OBJECT"),
    )
    result_df = object_table.publish_rolled_forward(store, inventory_df, log_df)
    assert_same_rows(
        result_df.select("key", "source"), [("kept", "inventory"), ("new", "log")]
    )
