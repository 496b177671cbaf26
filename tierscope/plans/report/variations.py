"""Cost report variants: by bucket, by storage class and lookback window, and by rate card."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.numbers import coalesce_zero
from tierscope.functions.prices import (
    CLASSES,
    READS_PER_PRICING_UNIT,
    STANDARD,
    bytes_to_gib,
    meets_cost_threshold,
)
from tierscope.functions.times import MONTH_DAYS, WINDOW_DAYS
from tierscope.operators.joins import lookup_join
from tierscope.operators.usage import recent_prefix_usage, window_columns
from tierscope.plans.report.cost_report import prefix_usage

# Approximate number of rate card rows per batch in the join with prefixes. There is usually only one batch.
RATES_PER_BATCH = 1_000


def bucket_prefix_cost_report(
    inventory: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Report sizes and windowed read metrics per bucket and prefix. Reads are matched on both bucket and key."""
    valid_inventory = inventory.filter("bucket IS NOT NULL")
    usage = prefix_usage(
        valid_inventory,
        log.withColumnRenamed("bucket_name", "bucket"),
        as_of,
        by=["bucket"],
    )
    return usage.filter(meets_cost_threshold("inv_total_bytes")).select(
        "bucket",
        "prefix",
        "prefix_level",
        "inv_total_bytes",
        STANDARD.storage_dollars("inv_total_bytes").alias("inv_total_dollar_standard"),
        *window_columns(),
    )


def prefix_class_monthly_costs(
    inventory: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return costs per reported prefix, storage class and window, scaling read costs to a month for the total."""
    usage = prefix_usage(inventory, log, as_of).filter(
        meets_cost_threshold("inv_total_bytes")
    )
    stack_args = ", ".join(
        f"{days}, op_count_{days}d, op_bytes_{days}d" for days in WINDOW_DAYS
    )
    window_usage = usage.selectExpr(
        "prefix",
        "prefix_level",
        "inv_total_bytes",
        f"stack({len(WINDOW_DAYS)}, {stack_args}) AS (window_days, read_count, read_bytes)",
    )
    class_costs = [
        F.struct(
            F.lit(storage_class.name).alias("storage_class"),
            storage_class.storage_dollars("inv_total_bytes").alias("storage_dollars"),
            storage_class.read_dollars(F.col("read_count"), F.col("read_bytes")).alias(
                "read_dollars"
            ),
        )
        for storage_class in CLASSES
    ]
    return window_usage.select(
        "prefix", "prefix_level", "window_days", F.inline(F.array(*class_costs))
    ).select(
        "prefix",
        "prefix_level",
        "storage_class",
        "window_days",
        "storage_dollars",
        "read_dollars",
        F.expr(f"storage_dollars + read_dollars * {MONTH_DAYS} / window_days").alias(
            "monthly_dollars"
        ),
    )


def prefix_costs_by_rate_card(
    inventory: DataFrame, log: DataFrame, rate_cards: DataFrame, as_of: datetime
) -> DataFrame:
    """Return monthly storage and read costs for every combination of reported prefix and rate card row."""
    rate_count = rate_cards.count()
    max_batch_id = rate_count // RATES_PER_BATCH
    batched_rates = rate_cards.withColumn(
        "batch", F.pmod(F.hash("card", "storage_class"), F.lit(max_batch_id + 1))
    )
    usage = recent_prefix_usage(inventory, log, as_of).filter(
        meets_cost_threshold("total_bytes")
    )
    replicated_usage = usage.withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.lit(max_batch_id)))
    )
    return lookup_join(
        replicated_usage, batched_rates, ["batch"], max_rows=rate_count
    ).select(
        "prefix",
        "card",
        "storage_class",
        (bytes_to_gib("total_bytes") * coalesce_zero("storage_per_gib")).alias(
            "storage_dollars"
        ),
        (bytes_to_gib("read_bytes") * coalesce_zero("retrieval_per_gib")).alias(
            "retrieval_dollars"
        ),
        (
            F.col("read_count")
            / READS_PER_PRICING_UNIT
            * coalesce_zero("per_10k_reads")
        ).alias("request_dollars"),
    )
