"""Costs not covered by the report's what-if pricing: actual storage classes, noncurrent versions and small objects."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.keys import folder
from tierscope.functions.numbers import safe_divide, sum_or_zero
from tierscope.functions.prices import (
    CLASSES,
    MIN_BILLED_BYTES,
    STANDARD,
    STANDARD_IA,
    map_storage_class,
)
from tierscope.functions.times import timestamp_literal, whole_days_between
from tierscope.operators.objects import (
    is_live,
    parse_keyed_rows,
    latest_delivery,
    objects_with_known_size,
)
from tierscope.operators.ordered import with_next_time
from tierscope.operators.rollup import count_of, roll_up, sum_of

OTHER_CLASS = "OTHER"
# Candidate retention periods for noncurrent versions.
KEEP_DAYS = (7, 30, 90, 365)

_IS_NONCURRENT = "islatest = 'false' AND isdeletemarker = 'false'"


def _listed_versions(inventory: DataFrame) -> DataFrame:
    """Return the latest delivery's deduplicated versions and delete markers, with size and timestamp parsed."""
    return parse_keyed_rows(
        latest_delivery(inventory)
        .filter("isdeletemarker IN ('true', 'false')")
        .distinct()
    )


def actual_class_costs(inventory: DataFrame) -> DataFrame:
    """Compute current storage costs per prefix and actual storage class, including noncurrent versions."""
    has_price = F.col("storageclass").isin(
        [storage_class.listed_as for storage_class in CLASSES]
    )
    versions = (
        _listed_versions(inventory)
        .filter("isdeletemarker = 'false'")
        .withColumn(
            "storageclass",
            F.when(has_price, F.col("storageclass")).otherwise(OTHER_CLASS),
        )
    )
    prefixes = roll_up(
        versions,
        by=["storageclass"],
        version_count=count_of(),
        total_bytes=sum_of("size"),
    )
    prefix_window = Window.partitionBy("prefix")
    return prefixes.select(
        "prefix",
        "prefix_level",
        "storageclass",
        "version_count",
        "total_bytes",
        map_storage_class(
            "storageclass", lambda c: c.storage_dollars("total_bytes"), listed=True
        ).alias("dollars"),
        safe_divide("total_bytes", F.sum("total_bytes").over(prefix_window)).alias(
            "byte_share"
        ),
    )


def noncurrent_version_costs(inventory: DataFrame) -> DataFrame:
    """Summarize noncurrent versions, their storage cost and delete markers for each prefix that has any."""
    is_noncurrent = F.expr(_IS_NONCURRENT)
    prefixes = roll_up(
        _listed_versions(inventory),
        current_bytes=sum_of(F.when(is_live(), F.col("size"))),
        noncurrent_count=count_of(is_noncurrent),
        noncurrent_bytes=sum_of(F.when(is_noncurrent, F.col("size"))),
        marker_count=count_of(F.col("isdeletemarker") == "true"),
    )
    return prefixes.filter("noncurrent_count > 0 OR marker_count > 0").withColumn(
        "noncurrent_dollars", STANDARD.storage_dollars("noncurrent_bytes")
    )


def noncurrent_expiry_savings(
    inventory: DataFrame, as_of: datetime, retention_days: Sequence[int] = KEEP_DAYS
) -> DataFrame:
    """Estimate bytes freed and monthly savings from expiring noncurrent versions, per folder and retention period.

    Retention starts when a version is superseded by the next version or delete marker for its bucket and key.
    Each version is priced in its own storage class, falling back to standard if that class has no price.
    """
    is_noncurrent = F.expr(_IS_NONCURRENT)
    size = F.when(is_noncurrent, F.col("size"))
    storage_cost = map_storage_class(
        "storageclass", lambda c: c.storage_dollars(size), listed=True
    )
    measures = {
        "version_count": F.count_if(is_noncurrent),
        "total_bytes": sum_or_zero(size),
        "saving_dollars": sum_or_zero(
            F.coalesce(storage_cost, STANDARD.storage_dollars(size))
        ),
    }
    totals_by_timestamp = (
        _listed_versions(inventory)
        .filter("lastmodified_ts IS NOT NULL")
        .groupBy("bucket", "key", "lastmodified_ts")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    return (
        with_next_time(
            totals_by_timestamp, ["bucket", "key"], "lastmodified_ts", "replaced_ts"
        )
        .filter("version_count > 0")
        .withColumn("keep_days", F.explode(F.lit(list(retention_days))))
        .filter(
            whole_days_between(F.col("replaced_ts"), timestamp_literal(as_of))
            >= F.col("keep_days")
        )
        .groupBy(folder(), "keep_days")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def small_object_overhead(
    inventory: DataFrame, min_billed_bytes: int = MIN_BILLED_BYTES
) -> DataFrame:
    """Compare Standard cost to Standard-IA cost, with its minimum billable size, for prefixes with small objects."""
    prefixes = roll_up(
        objects_with_known_size(inventory),
        object_count=count_of(),
        small_count=count_of(F.col("size") < min_billed_bytes),
        total_bytes=sum_of("size"),
        billed_bytes=sum_of(F.greatest("size", F.lit(min_billed_bytes))),
    )
    return prefixes.filter("small_count > 0").withColumns(
        {
            "standard_dollars": STANDARD.storage_dollars("total_bytes"),
            "standard_ia_dollars": STANDARD_IA.storage_dollars("billed_bytes"),
        }
    )
