"""Streaming ingestion of raw log files into a typed request table partitioned by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierscope.functions.numbers import sum_or_zero
from tierscope.functions.times import to_calendar_date
from tierscope.plans.quality.validation import classify_log_lines
from tierscope.sources.schemas import LOG_SCHEMA
from tierscope.sources.store import Transaction, Store, StoredTable
from tierscope.sources.text_files import stream_lines
from tierscope.streaming.runner import start_transactional_stream

REQUESTS = StoredTable(
    "requests",
    f"{LOG_SCHEMA}, request_ts timestamp_ntz, log_file string, request_date date",
    partition_by="request_date",
)
QUARANTINE = StoredTable("quarantine", "file_name string, reason string, line string")


def _ingest_lines(lines: DataFrame, change: Transaction) -> None:
    is_invalid = F.col("reason").isNotNull()
    # Persist so that lines are parsed once for both tables. Only invalid lines need their raw text.
    classified_df = (
        classify_log_lines(lines)
        .withColumn("line", F.when(is_invalid, F.col("line")))
        .persist()
    )
    try:
        valid_df = classified_df.filter(~is_invalid).withColumnRenamed(
            "file_name", "log_file"
        )
        change.append(
            REQUESTS,
            valid_df.withColumn("request_date", to_calendar_date("request_ts")),
        )
        change.append(QUARANTINE, classified_df.filter(is_invalid).hint("rebalance"))
    finally:
        classified_df.unpersist()


def start_ingest(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start ingesting `file_name` and `line` rows into the request table by date, quarantining invalid lines."""
    return start_transactional_stream(lines, store, _ingest_lines, every)


def summarize_daily_operations(store: Store) -> DataFrame:
    """Return the ingested record count, file count and bytes sent per day and operation."""
    return (
        store.read(REQUESTS)
        .groupBy("request_date", "operation")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("log_file").alias("file_count"),
            sum_or_zero("bytessent").alias("sent_bytes"),
        )
    )


def ingest_folder(spark: SparkSession, log_dir: str, output_dir: str) -> DataFrame:
    """Ingest unprocessed files under `log_dir` and return a summary of the request table."""
    store = Store(spark, output_dir)
    start_ingest(stream_lines(spark, log_dir), store).awaitTermination()
    return summarize_daily_operations(store)
