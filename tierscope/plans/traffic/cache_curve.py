"""Exact request and byte hit ratios for LRU caches of several capacities.

The cache is not simulated. A download is a hit if its *reuse distance*, the total size of the distinct keys
downloaded since its key's previous download, fits in the cache (Mattson et al., 1970). That equals the weight
of all downloads in this reuse interval minus the weight of the intervals nested inside it, since each of those
repeats a key. To sum nested intervals, the timeline is partitioned into blocks. Intervals that end in the same
block are processed in one task, as are those that start in the same block. The rest are aggregated per block pair.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.numbers import coalesce_zero, safe_divide, sum_or_zero
from tierscope.functions.prices import GIB
from tierscope.operators.joins import get_rows_per_task, salted_join
from tierscope.operators.ordered import exclusive_running_sums
from tierscope.operators.real_requests import deduplicate_requests
from tierscope.operators.requests import keyed_requests
from tierscope.sources.workspace import materialize

CAPACITIES_GIB = (16, 128, 1_024, 8_192, 65_536, 524_288)
# Block size as a multiple of the rows-per-task limit. Rows hold only a few numbers, so more fit in a task.
_DOWNLOADS_PER_ROW = 20


def _sequence_downloads(log: DataFrame) -> DataFrame:
    """Return each download's `key`, `weight`, bytes `sent`, index (`turn`) and inclusive running weight (`so_far`)."""
    operation_filter = "upper(operation) IN ('REST.GET.OBJECT', 'WEBSITE.GET.OBJECT')"
    successful_gets = log.filter(
        f"{operation_filter} AND httpstatus IN ('200', '206') AND objectsize > 0"
    )
    sent_bytes = coalesce_zero("bytessent").alias("sent")
    downloads = materialize(
        deduplicate_requests(
            keyed_requests(successful_gets),
            "key",
            "request_ts",
            "objectsize",
            sent_bytes,
        )
    )
    weighted_downloads = salted_join(
        downloads,
        downloads.groupBy("key").agg(F.max("objectsize").alias("weight")),
        ["key"],
    )
    # Cast to decimal: the running weight includes repeat downloads, so it can overflow 64 bits on a long log.
    increments = weighted_downloads.withColumns(
        {"one": F.lit(1), "load": F.col("weight").cast("decimal(28)")}
    )
    running_sums = exclusive_running_sums(
        increments, [], ["request_ts", "key", "sent"], ["one", "load"]
    )
    return running_sums.selectExpr(
        "key", "weight", "sent", "one_before AS turn", "load_before + load AS so_far"
    )


def _build_reuse_intervals(downloads: DataFrame, block_size: int) -> DataFrame:
    """Pair each key's consecutive downloads as `start` and `stop`, with the repeat's bytes `sent` and the weight between."""
    current_download = F.struct("turn", "so_far")
    block_window = Window.partitionBy("key", "block").orderBy("turn")
    lagged_downloads = downloads.withColumn(
        "block", F.expr(f"turn DIV {block_size}")
    ).withColumns(
        {
            "previous": F.lag(current_download).over(block_window),
            "is_last": F.lead("turn").over(block_window).isNull(),
        }
    )
    # To limit skew, only a key's first and last download in each block go to its cross-block partition.
    interior_block = F.when(
        F.col("previous").isNotNull() & ~F.col("is_last"), F.col("block")
    )
    cross_block_lag = F.lag(current_download).over(
        Window.partitionBy("key", interior_block).orderBy("turn")
    )
    repeats = lagged_downloads.withColumn(
        "previous", F.coalesce("previous", cross_block_lag)
    ).filter("previous IS NOT NULL")
    return repeats.selectExpr(
        "previous.turn AS start",
        "turn AS stop",
        f"previous.turn DIV {block_size} AS start_block",
        "block AS stop_block",
        "double(weight) AS weight",
        "sent",
        "double(so_far - previous.so_far) AS distance",
    )


def _subtract_nested_intervals(
    intervals: DataFrame, block_col: str, stop_col: str
) -> DataFrame:
    """Subtract from `distance` the weight of intervals in the same block with a later start and a lower `stop_col`."""

    def subtract_within_block(table: pa.Table) -> pa.Table:
        table = table.sort_by([("start", "descending")])
        rank = np.unique(table[stop_col].to_numpy(), return_inverse=True)[1]
        weight = table["weight"].to_numpy()
        distance = table["distance"].to_numpy().copy()
        order = np.arange(len(table))
        # Radix-partition by rank, high bit first. In each group, 1-bit rows subtract the weight of preceding 0-bit rows.
        for bit in reversed(range(int(rank.max()).bit_length())):
            group, is_bit_set = np.divmod(rank[order] >> bit, 2)
            prefix_sums = np.append(0, np.cumsum(weight[order] * (1 - is_bit_set)))
            distance[order] -= (
                prefix_sums[1:] - prefix_sums[np.searchsorted(group, group)]
            ) * is_bit_set
            order = order[np.argsort(rank[order] >> bit, kind="stable")]
        return table.drop_columns("distance").append_column(
            "distance", pa.array(distance)
        )

    return intervals.groupBy(block_col).applyInArrow(
        subtract_within_block,
        ", ".join(f"{name} {dtype}" for name, dtype in intervals.dtypes),
    )


def _subtract_cross_block_nested_intervals(intervals: DataFrame) -> DataFrame:
    """Subtract from `distance` the weight of intervals that start in a later block and stop in an earlier one."""
    block_cols = ["start_block", "stop_block"]
    pair_weights = materialize(
        intervals.groupBy(*block_cols).agg(F.sum("weight").alias("weight"))
    )
    last_block = pair_weights.select(F.max("stop_block")).first()[0] or 0
    stop_blocks = F.explode(F.sequence("start_block", F.lit(last_block))).alias(
        "stop_block"
    )
    grid = (
        pair_weights.select("start_block")
        .distinct()
        .select("start_block", stop_blocks)
        .join(pair_weights, block_cols, "left")
    )
    earlier_stops_window = Window.partitionBy("start_block").orderBy("stop_block")
    later_starts_window = Window.partitionBy("stop_block").orderBy(
        F.desc("start_block")
    )
    for window in (earlier_stops_window, later_starts_window):
        cumulative_weight = F.sum("weight").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        grid = grid.withColumn("weight", coalesce_zero(cumulative_weight))
    with_nested_weight = intervals.join(
        grid.withColumnRenamed("weight", "nested"), block_cols
    )
    return with_nested_weight.withColumn("distance", F.expr("distance - nested")).drop(
        "nested"
    )


def cache_hit_curve(
    log: DataFrame, capacities_gib: Sequence[int] = CAPACITIES_GIB
) -> DataFrame:
    """Return total downloads, total bytes sent, and the request and byte hit ratios for each cache capacity.

    A key's weight is the largest size at which it was downloaded. Writes do not invalidate cache entries.
    """
    downloads = materialize(_sequence_downloads(log))
    intervals = _subtract_cross_block_nested_intervals(
        materialize(
            _build_reuse_intervals(
                downloads, get_rows_per_task(log) * _DOWNLOADS_PER_ROW
            )
        )
    )
    reuse_distances = _subtract_nested_intervals(
        _subtract_nested_intervals(intervals, "stop_block", "stop"),
        "start_block",
        "stop_block",
    )
    download_count, sent_bytes = downloads.select(
        F.count("*"), sum_or_zero("sent")
    ).first()
    points = []
    for capacity in capacities_gib:
        is_hit = F.col("distance") <= capacity * GIB
        totals = {
            "capacity_gib": capacity,
            "download_count": download_count,
            "sent_bytes": sent_bytes,
        }
        points.append(
            F.struct(
                *[
                    F.lit(value).cast("bigint").alias(name)
                    for name, value in totals.items()
                ],
                safe_divide(F.count_if(is_hit), F.lit(download_count)).alias(
                    "hit_share"
                ),
                coalesce_zero(
                    safe_divide(F.sum(F.when(is_hit, F.col("sent"))), F.lit(sent_bytes))
                ).alias("byte_hit_share"),
            )
        )
    return (
        reuse_distances.select(F.array(*points).alias("points"))
        .select(F.inline("points"))
        .filter("download_count > 0")
    )
