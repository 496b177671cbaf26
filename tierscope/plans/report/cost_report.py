"""The prefix cost report: size, read activity and cost per storage class for each large prefix.

Each input is scanned once. The inventory and log are reduced to one row per key, joined, and rolled up
together, so the same two aggregations produce sizes, dates and windowed read metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import MAX_LEVEL
from tierscope.functions.prices import (
    DEEP_ARCHIVE,
    FLEXIBLE_RETRIEVAL,
    GIB,
    INSTANT_RETRIEVAL,
    MIN_REPORTED_DOLLARS,
    READS_PER_PRICING_UNIT,
    STANDARD,
    STANDARD_IA,
    StorageClass,
    bytes_to_gib,
)
from tierscope.functions.times import WINDOW_DAYS
from tierscope.operators.rollup import max_of, nullable_sum_of, min_of, roll_up
from tierscope.operators.usage import object_usage, window_columns, window_measures

# Storage classes in report column order. The cost threshold applies to the first class.
REPORT_CLASSES = (
    STANDARD,
    STANDARD_IA,
    DEEP_ARCHIVE,
    FLEXIBLE_RETRIEVAL,
    INSTANT_RETRIEVAL,
)

# The only log columns the report needs.
REPORT_LOG_COLUMNS = ("requestdatetime", "operation", "key")

# Maps each report date column to its source timestamp column.
_DATE_COLUMNS = {
    "first_s3_logs_date": "first_log_ts",
    "latest_s3_logs_date": "latest_log_ts",
    "first_s3_inventory_date": "inv_first_ts",
    "latest_s3_inventory_date": "inv_latest_ts",
}


def aggregate_prefix_metrics(
    objects: DataFrame,
    *,
    windows: Sequence[int] = WINDOW_DAYS,
    max_level: int = MAX_LEVEL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Roll up object usage into total bytes, first and last timestamps, and windowed read metrics per prefix."""
    usage = roll_up(
        objects,
        by=by,
        max_level=max_level,
        inv_total_bytes=nullable_sum_of("size"),
        **window_measures(windows),
        first_log_ts=min_of("first_read_ts"),
        latest_log_ts=max_of("last_read_ts"),
        inv_first_ts=min_of("lastmodified_ts"),
        inv_latest_ts=max_of("lastmodified_ts"),
    )
    return usage.withColumn("inv_total_gb", bytes_to_gib("inv_total_bytes"))


def prefix_usage(
    inventory: DataFrame, log: DataFrame, as_of: datetime, *, by: Sequence[str] = ()
) -> DataFrame:
    """Return usage metrics per prefix, before pricing and the cost threshold are applied."""
    return aggregate_prefix_metrics(object_usage(inventory, log, as_of, by=by), by=by)


def storage_price_columns(
    classes: Sequence[StorageClass] = REPORT_CLASSES,
) -> list[str]:
    """Return SQL expressions for the monthly cost of storing `inv_total_gb` in each storage class."""
    return [
        f"inv_total_gb * {c.storage_per_gib!r}D AS inv_total_dollar_{c.name}"
        for c in classes
    ]


def _read_price_columns(days: int, storage_class: StorageClass) -> list[str]:
    """Return SQL expressions for the retrieval and request costs of one lookback window in one storage class."""
    read_bytes = f"op_bytes_{days}d"
    read_count = f"op_count_{days}d"
    units = f"{read_count} / {READS_PER_PRICING_UNIT}D"
    request_fees = [
        f"{units} * {fee!r}D"
        for fee in (storage_class.restores_per_10k, storage_class.requests_per_10k)
    ]
    return [
        f"{read_bytes} / {GIB}D * {storage_class.retrieval_per_gib!r}D AS {read_bytes}_dollar_{storage_class.name}",
        f"{' + '.join(request_fees)} AS {read_count}_dollar_{storage_class.name}",
    ]


def report_columns_sql(
    windows: Sequence[int] = WINDOW_DAYS,
    classes: Sequence[StorageClass] = REPORT_CLASSES,
) -> list[str]:
    """Return SQL expressions that derive all report columns from prefix metrics."""
    return [
        "prefix",
        "prefix_level",
        "inv_total_bytes",
        "inv_total_gb",
        *[
            f"CAST(CAST({ts_col} AS DATE) AS STRING) AS {name}"
            for name, ts_col in _DATE_COLUMNS.items()
        ],
        *storage_price_columns(classes),
        *window_columns(windows),
        *[
            sql
            for days in windows
            for storage_class in classes[1:]
            for sql in _read_price_columns(days, storage_class)
        ],
    ]


def priced(
    prefix_metrics: DataFrame,
    min_dollars: float = MIN_REPORTED_DOLLARS,
    windows: Sequence[int] = WINDOW_DAYS,
    classes: Sequence[StorageClass] = REPORT_CLASSES,
) -> DataFrame:
    """Filter prefixes by the cost threshold, sort by descending size, and compute the report columns."""
    filtered = prefix_metrics.filter(
        classes[0].storage_dollars("inv_total_bytes") >= min_dollars
    )
    return filtered.orderBy(F.desc("inv_total_bytes"), "prefix").selectExpr(
        *report_columns_sql(windows, classes)
    )


def prefix_cost_report(
    inventory: DataFrame,
    log: DataFrame,
    as_of: datetime | None = None,
    *,
    min_dollars: float = MIN_REPORTED_DOLLARS,
    windows: Sequence[int] = WINDOW_DAYS,
    max_level: int = MAX_LEVEL,
    classes: Sequence[StorageClass] = REPORT_CLASSES,
    strict: bool = False,
) -> DataFrame:
    """Return one row per prefix costing at least `min_dollars` a month in the first storage class, largest first.

    The cost for each class assumes that the entire prefix is stored in it. Classes after the first charge
    for reads, so they also include read costs per window. Windows look back from `as_of`, which defaults
    to the current time. Prefix levels overlap, so rows are additive only within a single level.
    Invalid sizes and timestamps are treated as null, or raise an error if `strict` is set.
    """
    objects = object_usage(inventory, log, as_of, windows, strict=strict)
    return priced(
        aggregate_prefix_metrics(objects, windows=windows, max_level=max_level),
        min_dollars,
        windows,
        classes,
    )


def register_report(
    inventory: DataFrame,
    log: DataFrame,
    name: str = "prefix_cost_report",
    as_of: datetime | None = None,
    **options,
) -> DataFrame:
    """Register the report as the temporary view `name`. Without `as_of`, windows are relative to query time."""
    report = prefix_cost_report(inventory, log, as_of, **options)
    report.createOrReplaceTempView(name)
    return report
