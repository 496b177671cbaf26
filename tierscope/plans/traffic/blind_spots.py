"""Analyses of the discrepancies between the report's read model and actual traffic.

The report drops reads whose key matches no live object, and assumes that every other read fetches
the whole object at its current size. These analyses measure the impact of each assumption.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.keys import folder
from tierscope.functions.numbers import safe_divide, sum_or_zero
from tierscope.functions.parsing import percent_decoded
from tierscope.functions.times import MONTH_DAYS, days_before, hour_start_seconds
from tierscope.operators.objects import current_objects, is_live, version_events
from tierscope.operators.requests import (
    NO_VALUE,
    is_read,
    keyed_reads,
    filter_reads,
    reads_in_period,
)
from tierscope.operators.rollup import roll_up, sum_of

# Sentinel size for delete markers in a key's version history. It sorts below any real size.
_DELETE_MARKER_SIZE = -1


def unmatched_reads(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Return the read keys that the report omits because they match no live object, with the likely reason."""
    reads_per_key = (
        filter_reads(log)
        .groupBy("key")
        .agg(
            F.count("*").alias("read_count"),
            F.count_if(F.col("httpstatus") == "404").alias("not_found"),
            sum_or_zero("bytessent").alias("sent_bytes"),
            F.max("request_ts").alias("last_read_ts"),
        )
    )
    inventory_keys = inventory.groupBy("key").agg(
        F.count_if(is_live()).alias("live_rows")
    )
    reason = (
        F.when(F.col("key") == NO_VALUE, "bucket_operation")
        .when(F.col("live_rows").isNotNull(), "not_live")
        .when(F.col("not_found") == F.col("read_count"), "missing")
        .otherwise("unlisted")
    )
    return (
        reads_per_key.join(inventory_keys, "key", "left")
        .filter("coalesce(live_rows, 0) = 0")
        .select(
            "key", reason.alias("reason"), "read_count", "sent_bytes", "last_read_ts"
        )
    )


def encoded_key_reads(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Return objects with reads that match only after the logged key is percent-decoded.

    A logged key that already matches a live object is never decoded. Decoding runs once per distinct key.
    """
    object_keys = inventory.filter(is_live() & F.col("key").isNotNull()).selectExpr(
        "key", "true AS is_object", "0 AS reads"
    )
    read_keys = log.filter(is_read()).selectExpr(
        "key", "false AS is_object", "1 AS reads"
    )
    reads_per_key = (
        object_keys.unionByName(read_keys)
        .groupBy("key")
        .agg(F.bool_or("is_object").alias("is_object"), F.sum("reads").alias("reads"))
    )
    resolved_key = F.when(F.col("is_object"), F.col("key")).otherwise(
        percent_decoded("key")
    )
    return (
        reads_per_key.filter("is_object OR contains(key, '%')")
        .groupBy(resolved_key.alias("key"))
        .agg(
            F.expr("sum(IF(is_object, reads, NULL)) AS exact_reads"),
            F.expr("sum(IF(is_object, 0, reads)) AS decoded_reads"),
        )
        .filter("exact_reads IS NOT NULL AND decoded_reads > 0")
    )


def modelled_vs_sent_bytes(
    inventory: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Compare modelled and sent bytes per prefix over the last month, with read counts by HTTP status."""
    status_by_column = {
        "full_reads": "200",
        "range_reads": "206",
        "unchanged_reads": "304",
    }
    reads_per_key = (
        reads_in_period(log, days_before(as_of, MONTH_DAYS))
        .groupBy("key")
        .agg(
            F.count("*").alias("read_count"),
            *[
                F.count_if(F.col("httpstatus") == status).alias(name)
                for name, status in status_by_column.items()
            ],
            F.sum("bytessent").alias("sent_bytes"),
        )
    )
    prefix_totals = roll_up(
        reads_per_key.join(current_objects(inventory), "key"),
        read_count=sum_of("read_count"),
        **{name: sum_of(name) for name in status_by_column},
        other_reads=sum_of(F.expr(f"read_count - {' - '.join(status_by_column)}")),
        modelled_bytes=sum_of(F.expr("read_count * size")),
        sent_bytes=sum_of("sent_bytes"),
    )
    return prefix_totals.withColumn(
        "sent_ratio", safe_divide("sent_bytes", "modelled_bytes")
    )


def reads_at_historic_size(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Aggregate reads per folder, using the size of the object version that was current at read time.

    This is an as-of join, implemented as a union of version and read events per key. Sizes are first
    forward-filled within each hour, so no window partition holds more than an hour of events, even for a
    hot key. Reads that precede their hour's first version then use the last size from an earlier hour.
    """
    versions = version_events(inventory).selectExpr(
        "key",
        "lastmodified_ts AS time",
        f"coalesce(data_size, {_DELETE_MARKER_SIZE}) AS size",
        "0L AS reads",
    )
    read_events = keyed_reads(log).selectExpr(
        "key", "request_ts AS time", "CAST(NULL AS BIGINT) AS size", "1L AS reads"
    )
    timeline = (
        versions.unionByName(read_events)
        .groupBy("key", "time")
        .agg(F.max("size").alias("size"), F.sum("reads").alias("reads"))
        .withColumn("hour", hour_start_seconds("time"))
    )
    within_hour_window = Window.partitionBy("key", "hour").orderBy("time")
    hourly_totals = (
        timeline.withColumn(
            "met", F.last("size", ignorenulls=True).over(within_hour_window)
        )
        .groupBy("key", "hour")
        .agg(
            F.expr("sum(IF(met >= 0, reads, 0)) AS data_reads"),
            F.expr("sum(IF(met < 0, reads, 0)) AS deleted_reads"),
            F.expr("sum(IF(met IS NULL, reads, 0)) AS early_reads"),
            F.expr("sum(IF(met >= 0, reads * met, 0)) AS historic_bytes"),
            F.max_by("met", "time").alias("closing"),
        )
    )
    preceding_hours_window = (
        Window.partitionBy("key")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hourly_totals.withColumn(
            "opening", F.last("closing", ignorenulls=True).over(preceding_hours_window)
        )
        .groupBy(folder())
        .agg(
            F.expr("sum(data_reads + IF(opening >= 0, early_reads, 0)) AS data_reads"),
            F.expr(
                "sum(deleted_reads + IF(opening < 0, early_reads, 0)) AS deleted_reads"
            ),
            F.expr("sum(IF(opening IS NULL, early_reads, 0)) AS unknown_reads"),
            F.expr(
                "sum(historic_bytes + IF(opening >= 0, early_reads * opening, 0)) AS historic_bytes"
            ),
        )
        .filter("data_reads + deleted_reads + unknown_reads > 0")
    )
