"""Deduplicate log records, regardless of how often or how late they are redelivered."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierscope.functions.numbers import sum_or_zero
from tierscope.functions.times import to_calendar_date, truncate_to_week
from tierscope.operators.joins import get_rows_per_task, salt_bucket_count
from tierscope.operators.requests import is_read, filter_by_time
from tierscope.sources.schemas import LOG_COLUMNS, LOG_SCHEMA
from tierscope.sources.store import Transaction, Store, StoredTable
from tierscope.streaming.runner import start_transactional_stream

RECORDS = StoredTable(
    "records",
    f"{LOG_SCHEMA}, request_date date, fingerprint binary, week date",
    partition_by="week",
)
# Sizes of a record and a stored fingerprint, relative to the 1 KiB row assumed by the per-task row budget.
_RECORD_WEIGHT = 1 / 2
_FINGERPRINT_WEIGHT = 1 / 16
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_MAX_SPLIT_BYTES = 2**24


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the session's input split size at 16 MiB.

    A shuffle into many partitions buffers a task's entire input, and log rows grow tenfold when decoded.
    """
    original_setting = spark.conf.get(_SPLIT_SETTING)
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    spark.conf.set(_SPLIT_SETTING, min(split_bytes, _MAX_SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, original_setting)


def _deduplicate_skewed_rows(rows: DataFrame) -> DataFrame:
    """Apply map-side deduplication to rows repeated often enough to fill a task, leaving other rows unchanged."""
    salt_buckets = salt_bucket_count(rows, LOG_COLUMNS)
    return (
        rows
        if salt_buckets is None
        else rows.filter(salt_buckets == 1).unionByName(
            rows.filter(salt_buckets > 1).distinct()
        )
    )


def _append_new_records(rows: DataFrame, change: Transaction) -> None:
    """Append the batch's distinct records, excluding those whose SHA-256 fingerprint is already stored.

    Duplicates share a request time, so only fingerprints for the batch's request dates are read.
    Records are repartitioned by fingerprint before deduplication, with a target partition size independent
    of batch and store size. Most records are unique, so map-side aggregation would hold them all in memory.
    """
    daily_counts = (
        rows.groupBy("request_date", truncate_to_week("request_date").alias("week"))
        .count()
        .collect()
    )
    weeks = {day["week"] for day in daily_counts}
    stored_records = change.store.read(RECORDS, weeks).filter(
        F.col("request_date").isin([day["request_date"] for day in daily_counts])
    )
    stored_count = stored_records.count() if change.store.folders(RECORDS, weeks) else 0
    weighted_row_count = (
        _RECORD_WEIGHT * sum(day["count"] for day in daily_counts)
        + _FINGERPRINT_WEIGHT * stored_count
    )
    num_partitions = max(
        math.ceil(weighted_row_count / get_rows_per_task(rows)),
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    fingerprint = F.unhex(F.sha2(F.to_json(F.struct(*LOG_COLUMNS)), 256))
    records = (
        _deduplicate_skewed_rows(rows)
        .withColumn("fingerprint", fingerprint)
        .repartition(num_partitions, "fingerprint")
        .distinct()
    )
    if stored_count:
        records = records.join(
            stored_records.repartition(num_partitions, "fingerprint"),
            "fingerprint",
            "left_anti",
        )
    change.append(RECORDS, records.withColumn("week", truncate_to_week("request_date")))


def start_dedup(
    log: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates log records on all 24 fields and stores them.

    For large batches, run the stream within `small_splits` to minimize memory usage.
    """
    rows = filter_by_time(log).select(
        *LOG_COLUMNS, to_calendar_date("request_ts").alias("request_date")
    )
    return start_transactional_stream(
        rows, store, _append_new_records, trigger_interval
    )


def summarize_daily_records(store: Store) -> DataFrame:
    """Return the distinct record count, read count and bytes sent per day."""
    return (
        store.read(RECORDS)
        .groupBy("request_date")
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(is_read()).alias("read_count"),
            sum_or_zero("bytessent").alias("sent_bytes"),
        )
    )
