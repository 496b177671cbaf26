"""Estimate distinct key and client counts for reads using HyperLogLog sketches.

Sketches are mergeable, so distinct counts can be rolled up across prefixes and days like sums.
Estimates are nearly exact at low cardinality and have about 0.8% relative error at high cardinality.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import top_prefix
from tierscope.functions.times import (
    MONTH_DAYS,
    QUARTER_DAYS,
    to_calendar_date,
    days_before,
    preceding_dates,
)
from tierscope.operators.requests import NO_VALUE, keyed_reads
from tierscope.operators.rollup import Measure, count_of, roll_up
from tierscope.sources.store import Store, StoredTable

# A sketch has up to 2^14 registers, which take 8 KiB.
SKETCH_BITS = 14
WEEK_DAYS = 7

DAILY_KEYS = StoredTable(
    "daily_keys", "top_prefix string, read_date date, read_count bigint, keys binary"
)


def _sketch_of(column: str, condition: Column | None = None) -> Measure:
    """Build an HLL sketch measure for a string column. Values are hashed first because sketches ignore empty strings."""
    hashed_value = (
        F.xxhash64(column)
        if condition is None
        else F.when(condition, F.xxhash64(column))
    )
    return Measure(
        F.hll_sketch_agg(hashed_value, SKETCH_BITS),
        lambda name: F.hll_union_agg(name, True),
    )


def approx_prefix_reach(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return the last quarter's read count and approximate distinct key and client IP counts per prefix."""
    prefixes = roll_up(
        keyed_reads(log, days_before(as_of, QUARTER_DAYS)),
        read_count=count_of(),
        keys=_sketch_of("key"),
        addresses=_sketch_of("remoteip", F.col("remoteip") != NO_VALUE),
    )
    return prefixes.select(
        "prefix",
        "prefix_level",
        "read_count",
        F.hll_sketch_estimate("keys").alias("key_estimate"),
        F.hll_sketch_estimate("addresses").alias("address_estimate"),
    )


def store_daily_keys(store: Store, log: DataFrame) -> DataFrame:
    """Persist and return the read count and key sketch for each top-level prefix and day."""
    summaries = (
        keyed_reads(log)
        .groupBy(top_prefix(), to_calendar_date("request_ts").alias("read_date"))
        .agg(F.count("*").alias("read_count"), _sketch_of("key").of_rows.alias("keys"))
    )
    with store.commit() as transaction:
        return transaction.replace(DAILY_KEYS, summaries)


def _estimate_distinct_keys(condition: Column | None = None) -> Column:
    return F.hll_sketch_estimate(
        F.hll_union_agg(
            "keys" if condition is None else F.when(condition, F.col("keys")), True
        )
    )


def keys_read_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return reads and approximate distinct keys per top-level prefix for a date range, without rescanning the log."""
    summaries_in_range = summaries.filter(
        F.col("read_date").between(start_date, end_date)
    )
    return summaries_in_range.groupBy("top_prefix").agg(
        F.sum("read_count").alias("read_count"), _estimate_distinct_keys().alias("keys")
    )


def rolling_keys_read(
    summaries: DataFrame, as_of: datetime, days: int = QUARTER_DAYS
) -> DataFrame:
    """Estimate distinct keys read in the trailing 7-day and 30-day windows for each of the last `days` days."""
    report_dates = preceding_dates(as_of, days)
    window_end_dates = F.sequence("read_date", F.date_add("read_date", MONTH_DAYS - 1))
    return (
        summaries.filter(
            F.col("read_date").between(
                days_before(report_dates[0], MONTH_DAYS - 1).date(), report_dates[-1]
            )
        )
        .withColumn("as_of_date", F.explode(window_end_dates))
        .filter(F.col("as_of_date").between(report_dates[0], report_dates[-1]))
        .groupBy("top_prefix", "as_of_date")
        .agg(
            F.sum("read_count").alias("read_count_30d"),
            _estimate_distinct_keys(
                F.datediff("as_of_date", "read_date") < WEEK_DAYS
            ).alias("keys_7d"),
            _estimate_distinct_keys().alias("keys_30d"),
        )
    )
