"""Ordered computations over groups of any size.

A window function shuffles a whole group to one task. These operators split each group into blocks by
sort key range, process the blocks in parallel, and carry only per-block aggregates between them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.numbers import ceil_percent, coalesce_zero
from tierscope.functions.times import hour_start_seconds
from tierscope.sources.workspace import materialize

_BLOCKS_PER_LOG_UNIT = 2_048


def _block_of(value: Column) -> Column:
    """Map an integer to a monotonic, log-scale block ID. Each block spans about 0.05% of the value.

    There are fewer than 180,000 blocks across all 64-bit values, regardless of the data distribution.
    """
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BLOCKS_PER_LOG_UNIT)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    minima: Sequence[str] = (),
) -> DataFrame:
    """For each of `sum_cols`, add `<name>_before` (group sum over smaller `order_col` values) and `<name>_total`.

    For the columns in `minima`, `<name>_before` is the minimum over those rows instead.
    `order_col` must hold integers, and neither it nor the group columns may be null. Equal values go to
    the same task, so `df` should be pre-aggregated to a few rows per group and value.
    """
    block_keys = [*group_cols, "_block"]
    with_block = df.withColumn("_block", _block_of(F.col(order_col)))
    preceding_rows = (
        Window.partitionBy(*block_keys)
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    all_blocks = Window.partitionBy(*group_cols)
    preceding_blocks = all_blocks.orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    aggregates = {name: F.sum(name) for name in sum_cols} | {
        name: F.min(name) for name in minima
    }

    summaries = with_block.groupBy(*block_keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    offsets = summaries.select(
        *block_keys,
        *[
            aggregate.over(preceding_blocks).alias(f"_{name}_offset")
            for name, aggregate in aggregates.items()
        ],
        *[F.sum(name).over(all_blocks).alias(f"{name}_total") for name in sum_cols],
    )
    local_aggs = {
        f"_{name}_inside": aggregate.over(preceding_rows)
        for name, aggregate in aggregates.items()
    }
    return (
        with_block.withColumns(local_aggs)
        .join(offsets, block_keys)
        .select(
            *df.columns,
            *[
                (
                    coalesce_zero(f"_{name}_offset") + coalesce_zero(f"_{name}_inside")
                ).alias(f"{name}_before")
                for name in sum_cols
            ],
            *[
                F.least(f"_{name}_offset", f"_{name}_inside").alias(f"{name}_before")
                for name in minima
            ],
            *[f"{name}_total" for name in sum_cols],
        )
    )


def exclusive_running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """For each of `sum_cols`, add `<name>_before`, its sum over the group's preceding rows. Ties break arbitrarily.

    Blocks are range partitions with sampled boundaries. `order_cols` can be any type; `group_cols` must be non-null.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_block", F.spark_partition_id()
        )
    )
    block_keys = [*group_cols, "_block"]

    def sum_preceding(window: Window, suffix: str) -> dict[str, Column]:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            f"_{name}_{suffix}": coalesce_zero(F.sum(name).over(preceding_rows))
            for name in sum_cols
        }

    totals = partitioned.groupBy(*block_keys).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    offsets = totals.withColumns(
        sum_preceding(Window.partitionBy(*group_cols).orderBy("_block"), "offset")
    ).drop(*sum_cols)
    local_sums = partitioned.withColumns(
        sum_preceding(Window.partitionBy(*block_keys).orderBy(*order_cols), "inside")
    )
    sums = [
        F.expr(f"_{name}_offset + _{name}_inside AS {name}_before") for name in sum_cols
    ]
    return local_sums.join(offsets, block_keys).select(*df.columns, *sums)


def exact_percentiles(
    histogram: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return each group's `count` and named `percentiles`, using the nearest rank: ceil(percent x count / 100).

    `histogram` must have one row per group and integer value, with its `count`.
    """
    ranked = running_totals(histogram, group_cols, value_col, ["count"])
    cumulative_count = F.col("count_before") + F.col("count")
    return ranked.groupBy(*group_cols).agg(
        F.sum("count").alias("count"),
        *[
            F.min(
                F.when(
                    cumulative_count >= ceil_percent(F.col("count_total"), percent),
                    F.col(value_col),
                )
            ).alias(name)
            for name, percent in percentiles.items()
        ],
    )


def with_next_time(
    df: DataFrame, group_cols: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add the group's next `time_col` value as `output_col`, or null for its last row. Times must be unique per group.

    `lead` is first computed within each hour. Only the first and last row of each hour are then shuffled
    to one task per group, to link the last row of an hour to the first row of the next.
    """
    hour_window = Window.partitionBy(*group_cols, "_hour").orderBy(time_col)
    neighbours = {
        output_col: F.lead(time_col).over(hour_window),
        "_previous": F.lag(time_col).over(hour_window),
    }
    with_neighbours = df.withColumn("_hour", hour_start_seconds(time_col)).withColumns(
        neighbours
    )
    interior_hour = F.when(
        F.col(output_col).isNotNull() & F.col("_previous").isNotNull(), F.col("_hour")
    )
    boundary_window = Window.partitionBy(*group_cols, interior_hour).orderBy(time_col)
    return with_neighbours.withColumn(
        output_col, F.coalesce(output_col, F.lead(time_col).over(boundary_window))
    ).drop("_hour", "_previous")


def fill_gaps(
    df: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    dates: Sequence,
    measures: Sequence[str],
) -> DataFrame:
    """Return one row per group and date in `dates`, filling missing measures with 0.

    `df` must have at most one row per group and date. A row with a null date only adds its group to the output.
    """
    has_date = F.col(date_col).isNotNull()
    series = F.map_from_entries(
        F.collect_list(F.when(has_date, F.struct(date_col, F.struct(*measures))))
    )
    date_spine = F.expr(
        f"CAST(array({', '.join(repr(str(day)) for day in dates)}) AS ARRAY<DATE>)"
    )
    filled = (
        df.groupBy(*group_cols)
        .agg(series.alias("_series"))
        .withColumn(date_col, F.explode(date_spine))
    )
    point = F.try_element_at("_series", date_col)
    return filled.select(
        *group_cols,
        date_col,
        *[coalesce_zero(point[name]).alias(name) for name in measures],
    )
