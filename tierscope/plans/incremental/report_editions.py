"""Point-in-time snapshots of the report, one per delivery date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.prices import STANDARD, meets_cost_threshold
from tierscope.functions.times import MONTH_DAYS, timestamp_literal, days_before
from tierscope.operators.objects import delivery_dates, filter_live_rows, version
from tierscope.operators.requests import reads_in_period
from tierscope.operators.rollup import roll_up, sum_of
from tierscope.sources.store import Store, StoredTable

REPORT_SNAPSHOTS = StoredTable(
    "editions",
    "as_of_date date, prefix string, prefix_level bigint, inv_total_bytes bigint,"
    " inv_total_dollar_standard double, op_count_30d bigint, op_bytes_30d bigint",
    partition_by="as_of_date",
)

# A backfill computes this many snapshots in one pass over the inputs, and commits after each pass.
SNAPSHOTS_PER_PASS = 8


def build_report_snapshots(
    inventory: DataFrame, log: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Build the prefix report as of the start of each date, using the deliveries and reads up to that point.

    Versions and read counts are pivoted to one column per date, so all dates share one join and one rollup.
    """
    delivery_date = F.col("delivery_date")
    request_ts = F.col("request_ts")
    version_aggs, read_aggs, measures = [], [], {}
    for i, day in enumerate(dates):
        version_aggs.append(
            F.max(F.when(delivery_date <= day, version())).alias(f"version_{i}")
        )
        read_aggs.append(
            F.count_if(
                (request_ts >= timestamp_literal(days_before(day, MONTH_DAYS)))
                & (request_ts < timestamp_literal(day))
            ).alias(f"reads_{i}")
        )
        measures[f"size_{i}"] = sum_of(f"version_{i}.size")
        measures[f"reads_{i}"] = sum_of(
            F.expr(f"IF(version_{i} IS NULL, 0, reads_{i})")
        )
        measures[f"read_bytes_{i}"] = sum_of(F.expr(f"reads_{i} * version_{i}.size"))

    objects = (
        filter_live_rows(inventory.filter(delivery_date <= max(dates)))
        .groupBy("key")
        .agg(*version_aggs)
    )
    reads = (
        reads_in_period(log, days_before(min(dates), MONTH_DAYS), max(dates))
        .groupBy("key")
        .agg(*read_aggs)
    )
    stack_args = ", ".join(
        f"DATE '{day}', size_{i}, reads_{i}, read_bytes_{i}"
        for i, day in enumerate(dates)
    )
    snapshots = roll_up(objects.join(reads, "key", "left"), **measures).selectExpr(
        "prefix",
        "prefix_level",
        f"stack({len(dates)}, {stack_args}) AS (as_of_date, inv_total_bytes, op_count_30d, op_bytes_30d)",
    )
    above_threshold = snapshots.filter(meets_cost_threshold("inv_total_bytes"))
    return above_threshold.withColumn(
        "inv_total_dollar_standard", STANDARD.storage_dollars("inv_total_bytes")
    )


def publish_report_snapshots(
    store: Store, inventory: DataFrame, log: DataFrame, dates: Sequence[date]
) -> None:
    """Overwrite the snapshot partitions for `dates`, leaving other partitions unchanged."""
    with store.commit() as txn:
        txn.replace(
            REPORT_SNAPSHOTS, build_report_snapshots(inventory, log, dates), dates
        )
        txn.notes["editions"] = sorted(
            {*map(str, dates), *store.notes.get("editions", [])}
        )


def backfill(
    store: Store,
    inventory: DataFrame,
    log: DataFrame,
    per_pass: int = SNAPSHOTS_PER_PASS,
) -> DataFrame:
    """Publish a report snapshot for every delivery that is missing one, and return all snapshots."""
    pending_dates = [
        day
        for day in delivery_dates(inventory)
        if str(day) not in store.notes.get("editions", [])
    ]
    for start in range(0, len(pending_dates), per_pass):
        publish_report_snapshots(
            store, inventory, log, pending_dates[start : start + per_pass]
        )
    return store.read(REPORT_SNAPSHOTS)
