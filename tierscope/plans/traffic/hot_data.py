"""Analyses that identify frequently read data, which should stay in a warm storage class."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.keys import deepest_prefix, segment_count
from tierscope.functions.numbers import (
    ceil_percent,
    coalesce_zero,
    safe_divide,
    sum_or_zero,
)
from tierscope.functions.times import QUARTER_DAYS, WINDOW_DAYS, in_lookback_window
from tierscope.operators.ordered import running_totals
from tierscope.operators.requests import keyed_reads
from tierscope.operators.rollup import (
    count_of,
    aggregate_bottom_up,
    roll_up,
    sum_of,
    with_ancestors,
)
from tierscope.operators.usage import object_usage, recent_object_usage
from tierscope.sources.workspace import materialize

TOP_OBJECTS = 5
TARGET_PERCENTS = (10, 25, 50, 75, 90, 95, 99, 100)
# A prefix is hot if its own reads are at least the total read count divided by this value.
HOT_THRESHOLD_DIVISOR = 200


def top_objects_per_prefix(
    inventory: DataFrame, log: DataFrame, as_of: datetime, top_n: int = TOP_OBJECTS
) -> DataFrame:
    """Return the top N objects under each prefix by bytes read in the last month.

    Only a directory's top N objects can rank in an ancestor's top N, so the rest are never propagated upwards.
    Spark applies each rank limit in every task before the shuffle, so even a large prefix shuffles few rows.
    """

    def get_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("read_bytes"), F.desc("read_count"), "key"
        )
        return df.withColumn("position", F.row_number().over(rank_window)).filter(
            F.col("position") <= top_n
        )

    read_objects = recent_object_usage(inventory, log, as_of).filter("read_count > 0")
    ranked_objects = get_top_n(
        with_ancestors(
            get_top_n(read_objects.withColumn("leaf", deepest_prefix("key")), "leaf")
        ),
        "prefix",
    )
    prefix_totals = roll_up(read_objects, all_bytes=sum_of("read_bytes")).drop(
        "prefix_level"
    )
    return ranked_objects.join(prefix_totals, "prefix").select(
        "prefix",
        "prefix_level",
        "position",
        "key",
        "read_count",
        "read_bytes",
        safe_divide("read_bytes", "all_bytes").alias("byte_share"),
    )


def read_concentration(
    inventory: DataFrame,
    log: DataFrame,
    as_of: datetime,
    target_percents: Sequence[int] = TARGET_PERCENTS,
) -> DataFrame:
    """Return the minimum number of objects, and their total size, that cover each target share of a quarter's reads.

    Objects are selected by read count descending, then size ascending, without sorting individual objects.
    They are aggregated into tiers of equal read count, and size order matters only in the tier that reaches a target.
    """
    read_objects = recent_object_usage(inventory, log, as_of, QUARTER_DAYS).filter(
        "read_count > 0"
    )
    histogram = materialize(
        read_objects.groupBy("read_count", coalesce_zero("size").alias("size")).count()
    )
    tiers = histogram.groupBy("read_count").agg(
        F.sum("count").alias("objects"),
        F.sum(F.expr("count * read_count")).alias("reads"),
        F.sum(F.expr("count * size")).alias("bytes"),
    )
    cumulative_tiers = running_totals(
        tiers.withColumn("order", -F.col("read_count")),
        [],
        "order",
        ["objects", "reads", "bytes"],
    )
    cutoff_tiers = (
        cumulative_tiers.withColumn(
            "target_percent", F.explode(F.lit(list(target_percents)))
        )
        .withColumn(
            "missing",
            ceil_percent(F.col("reads_total"), F.col("target_percent"))
            - F.col("reads_before"),
        )
        .filter("missing BETWEEN 1 AND reads")
        .withColumn("needed", F.expr("(missing + read_count - 1) div read_count"))
    )
    # Safe to broadcast: there is only one cutoff tier per target.
    cutoff_histogram = histogram.join(F.broadcast(cutoff_tiers), "read_count")
    cumulative_by_size = running_totals(
        cutoff_histogram, ["target_percent"], "size", ["count"]
    )
    return (
        cumulative_by_size.filter("count_before < needed")
        .groupBy(
            "target_percent",
            F.expr("objects_before + needed").alias("object_count"),
            F.expr("reads_before + needed * read_count").alias("read_count"),
        )
        .agg(
            F.expr(
                "max(bytes_before) + sum(size * least(count, needed - count_before)) AS total_bytes"
            )
        )
    )


def prefix_working_set(
    inventory: DataFrame,
    log: DataFrame,
    as_of: datetime,
    windows: Sequence[int] = WINDOW_DAYS,
) -> DataFrame:
    """Return each prefix's working set per lookback window, based on each object's last read time."""
    measures = {}
    for days in windows:
        is_read_in_window = in_lookback_window("last_read_ts", as_of, days)
        measures[f"objects_{days}"] = count_of(is_read_in_window)
        measures[f"bytes_{days}"] = sum_of(F.when(is_read_in_window, F.col("size")))
    prefix_totals = roll_up(
        object_usage(inventory, log, as_of, windows=()),
        total_bytes=sum_of("size"),
        **measures,
    )
    stack_args = ", ".join(f"{days}, objects_{days}, bytes_{days}" for days in windows)
    return (
        prefix_totals.selectExpr(
            "prefix",
            "prefix_level",
            f"stack({len(windows)}, {stack_args}) AS (window_days, touched_objects, touched_bytes)",
            "total_bytes",
        )
        .filter("touched_objects > 0")
        .withColumn("touched_share", safe_divide("touched_bytes", "total_bytes"))
    )


def hierarchical_hot_prefixes(
    log: DataFrame, threshold_divisor: int = HOT_THRESHOLD_DIVISOR
) -> DataFrame:
    """Return the hierarchical heavy hitters: prefixes that are still hot after excluding their hot descendants."""
    prefix_totals = materialize(roll_up(keyed_reads(log), total_reads=count_of()))
    global_read_count = (
        prefix_totals.filter("prefix_level = 1")
        .agg(sum_or_zero("total_reads"))
        .first()[0]
    )

    def is_hot(read_count: Column) -> Column:
        return read_count * threshold_divisor >= global_read_count

    def get_attributed_reads(
        total_reads: Column, hot_descendant_reads: Column
    ) -> Column:
        return F.when(
            is_hot(total_reads - hot_descendant_reads), total_reads
        ).otherwise(hot_descendant_reads)

    # A prefix can only be hot if its total meets the threshold, leaving at most `threshold_divisor` per level.
    candidates = prefix_totals.filter(is_hot(F.col("total_reads"))).repartition(1)
    residual_reads = aggregate_bottom_up(
        candidates, "total_reads", get_attributed_reads
    ).select(
        "prefix",
        segment_count("prefix").cast("bigint").alias("prefix_level"),
        F.expr("total_reads - below AS own_reads"),
        "total_reads",
    )
    return residual_reads.filter(is_hot(F.col("own_reads")))
