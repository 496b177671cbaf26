"""Incrementally maintain read counts per key and day, so that jobs do not have to rescan old logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.times import to_calendar_date, truncate_to_week
from tierscope.operators.joins import lookup_join
from tierscope.operators.merge import merge_partitions
from tierscope.operators.requests import reads_in_period
from tierscope.sources.store import Store, StoredTable

# Records arrive up to a week late, so a batch of recent files rewrites about two partitions.
READ_COUNTS = StoredTable(
    "read_counts",
    "key string, read_date date, read_count bigint, first_read_ts timestamp_ntz, last_read_ts timestamp_ntz, week date",
    partition_by="week",
)
MERGED_FILES = StoredTable("merged_files", "log_file string")

BACKLOG_BATCHES = 3
_FILE_NAME_SAMPLE_SIZE = 1_000


def _combine_read_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("week", "key", "read_date").agg(
        F.sum("read_count").alias("read_count"),
        F.min("first_read_ts").alias("first_read_ts"),
        F.max("last_read_ts").alias("last_read_ts"),
    )


def _unmerged_files(store: Store, log: DataFrame) -> DataFrame:
    return (
        log.select("log_file")
        .distinct()
        .join(store.read(MERGED_FILES), "log_file", "left_anti")
    )


def merge_log_files(store: Store, log: DataFrame) -> None:
    """Add reads to the stored counts, skipping already merged files. `log` must contain complete files.

    The counts and the list of merged files are committed atomically, so a failure cannot double-count a file.
    """
    with store.commit() as txn:
        new_files = txn.append(MERGED_FILES, _unmerged_files(store, log))
        reads = reads_in_period(log).select("log_file", "key", "request_ts")
        new_reads = lookup_join(
            reads, new_files, ["log_file"], "left_semi", max_rows=new_files.count()
        ).select(
            truncate_to_week("request_ts").alias("week"),
            "key",
            to_calendar_date("request_ts").alias("read_date"),
            F.lit(1).alias("read_count"),
            F.col("request_ts").alias("first_read_ts"),
            F.col("request_ts").alias("last_read_ts"),
        )
        merge_partitions(
            txn, READ_COUNTS, _combine_read_counts(new_reads), _combine_read_counts
        )


def read_daily_counts(store: Store) -> DataFrame:
    """Return the stored read counts per key and day, with each day's first and last read timestamps."""
    return store.read(READ_COUNTS).drop("week")


def merge_backlog(
    store: Store, log: DataFrame, batches: int = BACKLOG_BATCHES
) -> DataFrame:
    """Merge all unprocessed log files, one commit per batch, and return the counts.

    Batches are file name ranges with sampled boundaries. Names begin with the delivery time, so each
    batch prunes the rest of the log, including older merged files, and touches few weekly partitions.
    """
    unmerged = _unmerged_files(store, log)
    sample = (
        unmerged.orderBy(F.xxhash64("log_file"))
        .limit(_FILE_NAME_SAMPLE_SIZE)
        .union(unmerged.orderBy("log_file").limit(1))
    )
    file_names = sorted(row["log_file"] for row in sample.collect())
    if file_names:
        boundaries = sorted(
            {file_names[len(file_names) * i // batches] for i in range(batches)}
        )
        for lower_bound, upper_bound in zip(boundaries, [*boundaries[1:], None]):
            batch = log.filter(F.col("log_file") >= lower_bound)
            merge_log_files(
                store,
                (
                    batch
                    if upper_bound is None
                    else batch.filter(F.col("log_file") < upper_bound)
                ),
            )
    return read_daily_counts(store)
