"""Incrementally aggregate read counts and bytes read from the log stream against a static inventory.

Object sizes are snapshotted from the inventory when the store is first used, so a restart reuses the
same sizes. Each batch is aggregated per key and materialized before the join. This gives Spark accurate
size statistics, so it shuffles the object table only when a batch is too large to broadcast.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierscope.functions.keys import folder
from tierscope.functions.numbers import coalesce_zero
from tierscope.functions.prices import meets_cost_threshold
from tierscope.functions.times import (
    WINDOW_DAYS,
    days_before,
    from_epoch_seconds,
    hour_start_seconds,
    to_utc,
    truncate_to_week,
)
from tierscope.operators.merge import sum_combiner
from tierscope.operators.objects import current_objects
from tierscope.operators.requests import reads_in_period
from tierscope.operators.rollup import roll_up, sum_of
from tierscope.operators.usage import window_columns, window_counts, window_measures
from tierscope.sources.store import Transaction, Store, StoredTable
from tierscope.sources.workspace import materialized
from tierscope.streaming.runner import start_transactional_stream

SIZES = StoredTable("sizes", "key string, size bigint")
PREFIX_WINDOWS = StoredTable(
    "prefix_windows",
    "prefix string, prefix_level bigint, inv_total_bytes bigint, "
    + ", ".join(f"{c} bigint" for c in window_columns()),
)
HOURLY_READS = StoredTable(
    "hourly_reads",
    "folder string, hour_start timestamp_ntz, read_count bigint, read_bytes bigint, week date",
    partition_by="week",
    combine=sum_combiner("read_count", "read_bytes"),
)


def start_prefix_windows(
    log: DataFrame,
    inventory: DataFrame,
    store: Store,
    as_of: datetime,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains read totals for the report's prefixes over lookback windows ending at `as_of`."""
    window_end = str(to_utc(as_of))
    if store.notes.get("as_of", window_end) != window_end:
        raise ValueError(
            f"{store.path} counts back from {store.notes['as_of']}; another as_of needs a new store"
        )
    if not store.folders(SIZES):
        with store.commit() as change:
            prefixes = roll_up(
                change.replace(SIZES, current_objects(inventory)),
                inv_total_bytes=sum_of("size"),
            )
            zero_totals = {name: F.lit(0) for name in window_columns()}
            change.replace(
                PREFIX_WINDOWS,
                prefixes.filter(meets_cost_threshold("inv_total_bytes")).withColumns(
                    zero_totals
                ),
            )
            change.notes["as_of"] = window_end

    def apply_reads(reads: DataFrame, change: Transaction) -> None:
        with materialized(
            reads.groupBy("key").agg(*window_counts(as_of))
        ) as key_counts:
            batch_totals = roll_up(
                key_counts.join(store.read(SIZES), "key"), **window_measures()
            )
            totals = (
                store.read(PREFIX_WINDOWS)
                .unionByName(batch_totals, allowMissingColumns=True)
                .groupBy("prefix", "prefix_level")
                .agg(
                    *[
                        F.sum(name).alias(name)
                        for name in ("inv_total_bytes", *window_columns())
                    ]
                )
            )
            change.replace(PREFIX_WINDOWS, totals.filter("inv_total_bytes IS NOT NULL"))

    recent_reads = reads_in_period(log, days_before(as_of, max(WINDOW_DAYS)))
    return start_transactional_stream(
        recent_reads.select("key", "request_ts"), store, apply_reads, trigger_interval
    )


def start_hourly_reads(
    log: DataFrame,
    inventory: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates read counts and bytes read per folder and hour.

    Each batch appends partial aggregates, so late data is always counted.
    """
    if not store.folders(SIZES):
        with store.commit() as change:
            change.replace(SIZES, current_objects(inventory))

    def apply_reads(reads: DataFrame, change: Transaction) -> None:
        with materialized(reads.groupBy("key", "hour_start").count()) as key_counts:
            batch_totals = key_counts.join(store.read(SIZES), "key").select(
                truncate_to_week("hour_start").alias("week"),
                folder(),
                "hour_start",
                F.col("count").alias("read_count"),
                (F.col("count") * coalesce_zero("size")).alias("read_bytes"),
            )
            change.append(HOURLY_READS, HOURLY_READS.combined(batch_totals))

    hour_start = from_epoch_seconds(hour_start_seconds("request_ts"))
    return start_transactional_stream(
        reads_in_period(log).select("key", hour_start.alias("hour_start")),
        store,
        apply_reads,
        trigger_interval,
    )


def read_hourly_totals(store: Store) -> DataFrame:
    """Return read counts and bytes read per folder and hour for the records processed so far."""
    return store.read(HOURLY_READS).drop("week")
