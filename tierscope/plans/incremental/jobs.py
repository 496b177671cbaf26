"""Incremental jobs that update stored tables from a directory of input tables.

Rerunning a job with the same `output_dir` processes only new input, or resumes an interrupted run.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tierscope.functions.times import REPORTING_TIME
from tierscope.plans.incremental import (
    object_table,
    read_counts,
    report_editions,
    state_history,
    stored_report,
)
from tierscope.plans.incremental.new_files import merge_new_files
from tierscope.sources.store import Store
from tierscope.sources.tables import TableCatalog
from tierscope.sources.workspace import resolve_output_dir


def inventory_delivery_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each new delivery into the object table (one row per key) and return the table."""
    store = Store(
        spark, resolve_output_dir(spark, output_dir, "inventory_delivery_upsert")
    )
    return merge_new_files(
        store,
        TableCatalog(spark, data_dir),
        "object_inventory",
        object_table.merge_new_deliveries,
    )


def inventory_roll_forward(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply writes and deletes logged since the latest inventory snapshot, overwriting the previous output."""
    tables = TableCatalog(spark, data_dir)
    store = Store(
        spark, resolve_output_dir(spark, output_dir, "inventory_roll_forward")
    )
    return object_table.publish_rolled_forward(store, tables.inventory, tables.log)


def object_state_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the SCD Type 2 history of each object's size, modification time and storage class."""
    store = Store(spark, resolve_output_dir(spark, output_dir, "object_state_history"))
    return merge_new_files(
        store,
        TableCatalog(spark, data_dir),
        "object_inventory",
        state_history.apply_new_deliveries,
    )


def daily_read_counts_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge new log files into the stored read counts per key and day, and return the counts."""
    store = Store(
        spark, resolve_output_dir(spark, output_dir, "daily_read_counts_upsert")
    )
    return merge_new_files(
        store, TableCatalog(spark, data_dir), "access_log", read_counts.merge_backlog
    )


def incremental_cost_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Update the `objects` and `reads` stores, then build the prefix cost report as of the start of the day."""
    tables = TableCatalog(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir, "incremental_cost_report")
    merge_deliveries = partial(object_table.merge_new_deliveries, together=True)
    merge_logs = partial(read_counts.merge_backlog, batches=1)
    objects = merge_new_files(
        Store(spark, f"{base_dir}/objects"),
        tables,
        "object_inventory",
        merge_deliveries,
    )
    daily_counts = merge_new_files(
        Store(spark, f"{base_dir}/reads"), tables, "access_log", merge_logs
    )
    return stored_report.build_report_from_stored(objects, daily_counts, as_of.date())


def prefix_report_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing report snapshots, one per delivery, and return all snapshots."""
    tables = TableCatalog(spark, data_dir)
    store = Store(
        spark, resolve_output_dir(spark, output_dir, "prefix_report_backfill")
    )
    return report_editions.backfill(store, tables.inventory, tables.log)
