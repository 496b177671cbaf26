"""Count the reads in the 24 hours after each write to identify data that is written but not used.

Reads and writes may arrive out of order. A batch's new writes are matched against all reads so far,
and its new reads against previously stored writes, so every pair is counted once. Each batch looks up
only its own keys in the stored tables and appends a delta for each affected write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierscope.functions.numbers import coalesce_zero
from tierscope.functions.times import (
    DAY_SECONDS,
    to_calendar_date,
    epoch_seconds,
    from_epoch_seconds,
    truncate_to_week,
)
from tierscope.operators.merge import read_matching_rows
from tierscope.operators.requests import WRITE_OPERATIONS, is_read, keyed_requests
from tierscope.sources.store import (
    Transaction,
    Store,
    StoredTable,
    get_partition_values,
)
from tierscope.sources.workspace import materialized
from tierscope.streaming.runner import start_transactional_stream


def _merge_write_stats(writes: DataFrame) -> DataFrame:
    return writes.groupBy("week", "key", "write_ts").agg(
        F.sum("read_count").alias("read_count"),
        F.min("first_read_delay_s").alias("first_read_delay_s"),
    )


READS = StoredTable(
    "reads",
    "key string, request_ts timestamp_ntz, reads bigint, week date",
    partition_by="week",
)
WRITES = StoredTable(
    "writes",
    "key string, write_ts timestamp_ntz, read_count bigint, first_read_delay_s bigint, week date",
    partition_by="week",
    combine=_merge_write_stats,
)


def count_reads_after(writes: DataFrame, reads: DataFrame) -> DataFrame:
    """Return the read count and first-read delay in the 24 hours after each (`key`, `write_ts`).

    To avoid a range join, writes and reads are unioned into one timeline per key and write date, which
    also includes the next day's reads. Each count is the difference between two running sums.
    """
    write_events = writes.select(
        "key",
        to_calendar_date("write_ts").alias("day"),
        epoch_seconds("write_ts").alias("second"),
        F.lit(0).alias("reads"),
    )
    candidate_write_day = F.explode(
        F.array(
            to_calendar_date("request_ts"),
            F.date_sub(to_calendar_date("request_ts"), 1),
        )
    )
    read_events = reads.select(
        "key",
        candidate_write_day.alias("day"),
        epoch_seconds("request_ts").alias("second"),
        "reads",
    )
    timeline = write_events.unionByName(
        read_events.join(
            write_events.select("key", "day").distinct(), ["key", "day"], "left_semi"
        )
    )

    def aggregate_from_offset(aggregate: Column, offset_seconds: int) -> Column:
        latest_first = Window.partitionBy("key", "day").orderBy(F.desc("second"))
        return aggregate.over(
            latest_first.rangeBetween(Window.unboundedPreceding, -offset_seconds)
        )

    read_count = aggregate_from_offset(F.sum("reads"), 0) - coalesce_zero(
        aggregate_from_offset(F.sum("reads"), DAY_SECONDS)
    )
    next_read_second = aggregate_from_offset(
        F.min(F.when(F.col("reads") > 0, F.col("second"))), 0
    )
    return (
        timeline.withColumns(
            {"read_count": read_count, "delay": next_read_second - F.col("second")}
        )
        .filter("reads = 0")
        .select(
            "key",
            from_epoch_seconds(F.col("second")).alias("write_ts"),
            "read_count",
            F.when(F.col("read_count") > 0, F.col("delay")).alias("first_read_delay_s"),
            truncate_to_week("day").alias("week"),
        )
    )


def _apply_per_second_counts(counts: DataFrame, change: Transaction) -> None:
    store = change.store
    nearby_weeks = F.array(
        *[
            truncate_to_week(F.date_add(to_calendar_date("request_ts"), offset))
            for offset in (-1, 1)
        ]
    )
    weeks = get_partition_values(
        WRITES, counts.select(F.explode(nearby_weeks).alias("week"))
    )

    new_reads = counts.filter("reads > 0").select(
        "key", "request_ts", "reads", truncate_to_week("request_ts").alias("week")
    )
    stored_writes = (
        read_matching_rows(store, WRITES, counts, ["key"], weeks)
        .select("key", "write_ts")
        .distinct()
    )
    new_writes = counts.filter("written").selectExpr("key", "request_ts AS write_ts")
    stored_reads = read_matching_rows(store, READS, new_writes, ["key"], weeks)
    new_writes = new_writes.join(stored_writes, ["key", "write_ts"], "left_anti")

    initial_counts = count_reads_after(new_writes, stored_reads.unionByName(new_reads))
    delta_counts = count_reads_after(stored_writes, new_reads).filter("read_count > 0")
    change.append(WRITES, initial_counts.unionByName(delta_counts))
    change.append(READS, new_reads)


def _apply_requests(requests: DataFrame, change: Transaction) -> None:
    per_second_counts = requests.groupBy("key", "request_ts").agg(
        F.count_if("is_read").alias("reads"), F.bool_or("is_write").alias("written")
    )
    with materialized(per_second_counts) as counts:
        _apply_per_second_counts(counts, change)


def start_reads_after_write(
    log: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains read statistics for each write in the log."""
    is_write = (F.col("httpstatus") == "200") & F.col("operation").isin(
        *WRITE_OPERATIONS
    )
    requests = keyed_requests(log.filter(is_read() | is_write))
    flagged_requests = requests.select(
        "key", "request_ts", is_read().alias("is_read"), is_write.alias("is_write")
    )
    return start_transactional_stream(
        flagged_requests, store, _apply_requests, trigger_interval
    )


def read_write_stats(store: Store) -> DataFrame:
    """Return each stored write with its read count and first-read delay over the following 24 hours."""
    return store.read(WRITES).drop("week")
