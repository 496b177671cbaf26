"""Build the prefix cost report from the stored object and read count tables, so daily runs read only new input."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.times import WINDOW_DAYS, days_before
from tierscope.plans.report.cost_report import aggregate_prefix_metrics, priced


def build_report_from_stored(
    objects: DataFrame, daily_counts: DataFrame, as_of: date
) -> DataFrame:
    """Build the report as of the start of `as_of`. The result matches a full recompute from all deliveries and logs."""
    window_aggs = [
        F.sum(
            F.when(
                F.col("read_date") >= days_before(as_of, days).date(),
                F.col("read_count"),
            )
        )
        for days in WINDOW_DAYS
    ]
    reads_per_key = daily_counts.groupBy("key").agg(
        F.min("first_read_ts").alias("first_read_ts"),
        F.max("last_read_ts").alias("last_read_ts"),
        *[
            agg.alias(f"op_count_{days}d")
            for agg, days in zip(window_aggs, WINDOW_DAYS)
        ],
    )
    return priced(aggregate_prefix_metrics(objects.join(reads_per_key, "key", "left")))
