"""Intermediate report tables for drilling down from a report row to its underlying data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import segment_count
from tierscope.functions.prices import bytes_to_gib
from tierscope.operators.joins import salted_join
from tierscope.operators.objects import current_objects
from tierscope.operators.requests import filter_reads
from tierscope.operators.rollup import (
    count_of,
    max_of,
    nullable_sum_of,
    min_of,
    roll_up,
    with_prefixes,
)
from tierscope.operators.usage import window_columns
from tierscope.plans.report.cost_report import prefix_usage, storage_price_columns


def object_prefixes(inventory: DataFrame) -> DataFrame:
    """Explode each object into one row per prefix that it rolls up to."""
    objects = current_objects(inventory).withColumn(
        "segment_count", segment_count("key").cast("bigint")
    )
    return with_prefixes(objects).select(
        "key", "prefix_level", "prefix", "segment_count", "size"
    )


def prefix_storage_costs(inventory: DataFrame) -> DataFrame:
    """Size, modification times and storage prices of every prefix, however small. Needs no log."""
    prefix_metrics = roll_up(
        current_objects(inventory),
        object_count=count_of(),
        inv_total_bytes=nullable_sum_of("size"),
        inv_first_ts=min_of("lastmodified_ts"),
        inv_latest_ts=max_of("lastmodified_ts"),
    )
    return prefix_metrics.withColumn(
        "inv_total_gb", bytes_to_gib("inv_total_bytes")
    ).selectExpr(
        "prefix",
        "prefix_level",
        "object_count",
        "inv_total_bytes",
        "inv_total_gb",
        "inv_first_ts",
        "inv_latest_ts",
        *storage_price_columns(),
    )


def log_reads(log: DataFrame) -> DataFrame:
    """Return every logged read with its timestamp, including reads of keys missing from the inventory."""
    return filter_reads(log).select(
        F.col("request_ts").alias("log_ts"), "operation", "key"
    )


def sized_reads(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Join each read counted by the report to its object's current size.

    Reads are not pre-aggregated, so the join is salted to spread hot keys across tasks.
    """
    sizes = current_objects(inventory).select("key", "size")
    return salted_join(log_reads(log), sizes, ["key"]).select(
        "log_ts", "operation", "key", "size"
    )


def prefix_read_windows(
    inventory: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return windowed read metrics for all prefixes, including small, hot ones below the report's cost threshold."""
    return prefix_usage(inventory, log, as_of).select(
        "prefix",
        "prefix_level",
        "inv_total_bytes",
        "first_log_ts",
        "latest_log_ts",
        *window_columns(),
    )
