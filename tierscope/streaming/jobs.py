"""Jobs that run the streaming queries over the input tables until all available data is processed.

Rerunning a job with the same `output_dir` processes only the files added since the previous run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierscope.functions.times import REPORTING_TIME
from tierscope.sources.store import Store
from tierscope.sources.tables import TableCatalog
from tierscope.sources.workspace import resolve_output_dir
from tierscope.streaming import (
    error_bursts,
    prefix_storage,
    read_totals,
    reads_after_write,
    request_dedup,
    wakeups,
)


def stream_request_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store log records, and return a daily summary."""
    store = Store(spark, resolve_output_dir(spark, output_dir, "stream_request_dedup"))
    with request_dedup.small_splits(spark):
        request_dedup.start_dedup(
            TableCatalog(spark, data_dir).stream("access_log"), store
        ).awaitTermination()
    return request_dedup.summarize_daily_records(store)


def stream_prefix_read_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Update the report's per-prefix read windows from the log stream."""
    tables = TableCatalog(spark, data_dir)
    store = Store(
        spark, resolve_output_dir(spark, output_dir, "stream_prefix_read_windows")
    )
    read_totals.start_prefix_windows(
        tables.stream("access_log"), tables.inventory, store, as_of
    ).awaitTermination()
    return store.read(read_totals.PREFIX_WINDOWS)


def stream_hourly_folder_reads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate read counts and bytes read per folder and hour, including late-arriving records."""
    tables = TableCatalog(spark, data_dir)
    store = Store(
        spark, resolve_output_dir(spark, output_dir, "stream_hourly_folder_reads")
    )
    read_totals.start_hourly_reads(
        tables.stream("access_log"), tables.inventory, store
    ).awaitTermination()
    return read_totals.read_hourly_totals(store)


def stream_prefix_storage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update bytes and storage cost per prefix from the inventory stream."""
    store = Store(spark, resolve_output_dir(spark, output_dir, "stream_prefix_storage"))
    prefix_storage.start_prefix_storage(
        TableCatalog(spark, data_dir).stream("object_inventory"), store
    ).awaitTermination()
    return prefix_storage.read_prefix_storage(store)


def stream_idle_key_wakeups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every read of a key that had not been read for at least 30 days."""
    store = Store(
        spark, resolve_output_dir(spark, output_dir, "stream_idle_key_wakeups")
    )
    wakeups.start_wakeups(
        TableCatalog(spark, data_dir).stream("access_log"), store
    ).awaitTermination()
    return wakeups.read_wakeups(store)


def stream_reads_after_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each write with its read activity over the following 24 hours."""
    store = Store(
        spark, resolve_output_dir(spark, output_dir, "stream_reads_after_write")
    )
    reads_after_write.start_reads_after_write(
        TableCatalog(spark, data_dir).stream("access_log"), store
    ).awaitTermination()
    return reads_after_write.read_write_stats(store)


def stream_error_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ten-minute windows in which most requests to a folder failed."""
    store = Store(spark, resolve_output_dir(spark, output_dir, "stream_error_bursts"))
    error_bursts.start_error_bursts(
        TableCatalog(spark, data_dir).stream("access_log"), store
    ).awaitTermination()
    return error_bursts.read_alerts(store)
