"""Detect wake-ups: reads of keys idle for a month, which would be slow and costly in a cold storage class.

Each key's reads are sessionized into *spans*, separated by gaps of at least `IDLE_DAYS`. A read inside a
span leaves the state unchanged, so even a hot key needs only a few rows. Each gap ends in a wake-up.
A batch looks up the spans for its own keys and appends only the spans and wake-ups that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierscope.functions.times import (
    to_calendar_date,
    interval_days,
    whole_days_between,
)
from tierscope.operators.merge import key_partition, read_matching_rows, sum_combiner
from tierscope.operators.requests import keyed_reads
from tierscope.sources.store import Transaction, Store, StoredTable
from tierscope.sources.workspace import materialized
from tierscope.streaming.runner import start_transactional_stream

IDLE_DAYS = 30


def _span_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("first_ts")


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each key's spans that overlap or are less than `IDLE_DAYS` apart."""
    previous_max_ts = F.max("last_ts").over(
        _span_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start_ts = F.when(
        F.col("first_ts") < previous_max_ts + interval_days(IDLE_DAYS), None
    ).otherwise(F.col("first_ts"))
    return (
        spans.withColumn("opens", span_start_ts)
        .select("key", F.max("opens").over(_span_window()).alias("first_ts"), "last_ts")
        .groupBy("key", "first_ts")
        .agg(F.max("last_ts").alias("last_ts"))
        .withColumn("part", key_partition())
    )


SPANS = StoredTable(
    "spans",
    "key string, first_ts timestamp_ntz, last_ts timestamp_ntz, part int",
    partition_by="part",
    combine=_merge_spans,
)
# A late read can invalidate a wake-up, which is then retracted by appending it with a `sign` of -1.
WAKEUPS = StoredTable(
    "wakeups",
    "key string, read_ts timestamp_ntz, previous_read_ts timestamp_ntz, idle_days bigint, sign bigint",
    combine=sum_combiner("sign"),
)


def _find_wakeups(spans: DataFrame, sign: int) -> DataFrame:
    previous_read_ts = F.lag("last_ts").over(_span_window())
    gaps = spans.select(
        "key",
        F.col("first_ts").alias("read_ts"),
        previous_read_ts.alias("previous_read_ts"),
    )
    return gaps.filter("previous_read_ts IS NOT NULL").withColumns(
        {
            "idle_days": whole_days_between(
                F.col("previous_read_ts"), F.col("read_ts")
            ),
            "sign": F.lit(sign),
        }
    )


def _apply_reads(reads: DataFrame, change: Transaction) -> None:
    daily_spans = reads.groupBy("key", to_calendar_date("request_ts")).agg(
        F.min("request_ts").alias("first_ts"), F.max("request_ts").alias("last_ts")
    )
    with (
        materialized(
            daily_spans.withColumn("part", key_partition()).select(*SPANS.columns)
        ) as batch_spans,
        materialized(
            _merge_spans(read_matching_rows(change.store, SPANS, batch_spans, ["key"]))
        ) as stored_spans,
    ):
        merged_spans = _merge_spans(stored_spans.unionByName(batch_spans))
        change.append(SPANS, merged_spans.join(stored_spans, SPANS.columns, "anti"))
        change.append(
            WAKEUPS,
            WAKEUPS.combined(
                _find_wakeups(merged_spans, 1).unionByName(
                    _find_wakeups(stored_spans, -1)
                )
            ),
        )


def start_wakeups(
    log: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the wake-ups table, retracting rows invalidated by late reads."""
    return start_transactional_stream(
        keyed_reads(log).select("key", "request_ts"),
        store,
        _apply_reads,
        trigger_interval,
    )


def read_wakeups(store: Store) -> DataFrame:
    """Return the reads that ended an idle period, based on the records processed so far."""
    return store.read(WAKEUPS).drop("sign")
