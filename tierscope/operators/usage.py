"""Join objects to their read statistics, the first step of most cost analyses.

The log is aggregated to one row per key before it is joined to the inventory. The join is one-to-one,
so even a hot key with a third of all requests causes no skew. Every read is assumed to fetch the
whole object at its current size, so bytes read equal read count times size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.times import (
    MONTH_DAYS,
    WINDOW_DAYS,
    days_before,
    in_lookback_window,
)
from tierscope.operators.objects import current_objects
from tierscope.operators.requests import filter_reads, reads_in_period
from tierscope.operators.rollup import Measure, roll_up, sum_of


def window_counts(
    as_of: datetime | None, windows: Sequence[int] = WINDOW_DAYS
) -> list[Column]:
    """Build the `op_count_<N>d` aggregates that count reads in each lookback window."""
    return [
        F.count_if(in_lookback_window("request_ts", as_of, days)).alias(
            f"op_count_{days}d"
        )
        for days in windows
    ]


def window_measures(windows: Sequence[int] = WINDOW_DAYS) -> dict[str, Measure]:
    """Build the `op_count_<N>d` and `op_bytes_<N>d` measures for objects that already have window counts."""
    measures = {}
    for days in windows:
        measures[f"op_count_{days}d"] = sum_of(f"op_count_{days}d")
        measures[f"op_bytes_{days}d"] = sum_of(F.expr(f"op_count_{days}d * size"))
    return measures


def window_columns(windows: Sequence[int] = WINDOW_DAYS) -> list[str]:
    """Return the column names of the window measures, in report order."""
    return [f"op_{metric}_{days}d" for days in windows for metric in ("count", "bytes")]


def object_usage(
    inventory: DataFrame,
    log: DataFrame,
    as_of: datetime | None,
    windows: Sequence[int] = WINDOW_DAYS,
    *,
    by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return each object with its `read_count`, first and last read timestamps, and reads per lookback window.

    `by` lists additional join keys, which must be present in both inputs.
    """
    read_stats = (
        filter_reads(log, strict=strict)
        .groupBy(*by, "key")
        .agg(
            F.count("*").alias("read_count"),
            F.min("request_ts").alias("first_read_ts"),
            F.max("request_ts").alias("last_read_ts"),
            *window_counts(as_of, windows),
        )
    )
    usage = current_objects(inventory, by=by, strict=strict).join(
        read_stats, [*by, "key"], "left"
    )
    return usage.fillna(0, ["read_count", *[f"op_count_{days}d" for days in windows]])


def recent_object_usage(
    inventory: DataFrame, log: DataFrame, as_of: datetime, days: int = MONTH_DAYS
) -> DataFrame:
    """Return each object with its `read_count` and `read_bytes` in one lookback window, both 0 if it was not read."""
    read_counts = (
        reads_in_period(log, days_before(as_of, days))
        .groupBy("key")
        .agg(F.count("*").alias("read_count"))
    )
    usage = (
        current_objects(inventory)
        .join(read_counts, "key", "left")
        .fillna(0, ["read_count"])
    )
    return usage.withColumn("read_bytes", F.expr("read_count * coalesce(size, 0)"))


def recent_prefix_usage(
    inventory: DataFrame, log: DataFrame, as_of: datetime, days: int = MONTH_DAYS
) -> DataFrame:
    """Return each prefix with its `total_bytes`, plus its `read_count` and `read_bytes` in one lookback window."""
    return roll_up(
        recent_object_usage(inventory, log, as_of, days),
        total_bytes=sum_of("size"),
        read_count=sum_of("read_count"),
        read_bytes=sum_of("read_bytes"),
    )
