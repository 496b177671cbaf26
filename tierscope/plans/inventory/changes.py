"""Object and prefix changes between consecutive deliveries, and version lifetimes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.keys import folder
from tierscope.functions.numbers import sum_or_zero
from tierscope.functions.prices import STANDARD, valid_storage_class
from tierscope.functions.times import to_calendar_date, interval_days
from tierscope.operators.objects import (
    current_objects,
    delivery_dates,
    is_live,
    parse_keyed_rows,
    latest_delivery_date,
    filter_live_rows,
    version,
    version_events,
)
from tierscope.operators.ordered import fill_gaps, with_next_time
from tierscope.operators.rollup import count_of, roll_up, sum_of

# Minimum storage durations of the cold classes: an object deleted early is billed for the full duration.
MINIMUM_STAY_DAYS = (30, 90, 180)


def stale_reported_objects(inventory: DataFrame) -> DataFrame:
    """Return objects that the report still prices but that are not live in the latest delivery, with the reason."""
    in_latest = F.col("delivery_date") == F.lit(latest_delivery_date(inventory))
    per_key = (
        parse_keyed_rows(inventory.filter(is_live() | in_latest))
        .groupBy("key")
        .agg(
            F.max(F.when(is_live(), version()))["size"].alias("size"),
            F.max(F.when(is_live(), F.col("delivery_date"))).alias(
                "last_live_delivery"
            ),
            F.count_if(in_latest & is_live()).alias("live_now"),
            F.count_if(
                in_latest & F.expr("islatest = 'true' AND isdeletemarker = 'true'")
            ).alias("deleted_now"),
            F.count_if(in_latest).alias("listed_now"),
        )
    )
    reason_sql = "CASE WHEN deleted_now > 0 THEN 'deleted' WHEN listed_now > 0 THEN 'not_live' ELSE 'gone' END AS reason"
    stale = per_key.filter("last_live_delivery IS NOT NULL AND live_now = 0")
    return stale.selectExpr("key", "size", "last_live_delivery", reason_sql)


def inventory_delivery_diff(inventory: DataFrame) -> DataFrame:
    """Return a change feed of the objects added, removed or modified by each delivery after the first.

    Each live row is exploded into the new state for its own delivery and the old state for the next, so a
    single aggregation compares all consecutive deliveries.
    """
    dates = delivery_dates(inventory)
    date_array = F.lit(dates).cast("array<date>")
    position = F.array_position(date_array, F.col("delivery_date")).cast("int") - 1
    live_rows = filter_live_rows(inventory).select(
        "key", version().alias("version"), position.alias("position")
    )
    exploded = live_rows.withColumn(
        "is_old", F.explode(F.array(F.lit(False), F.lit(True)))
    ).withColumn("position", F.col("position") + F.col("is_old").cast("int"))
    states = (
        exploded.filter(F.col("position").between(1, len(dates) - 1))
        .groupBy("position", "key")
        .agg(
            F.expr("max(IF(is_old, version, NULL)) AS old"),
            F.expr("max(IF(is_old, NULL, version)) AS new"),
        )
    )
    return states.filter("NOT old <=> new").select(
        F.get(date_array, "position").alias("delivery_date"),
        "key",
        F.expr(
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'modified' END AS change"
        ),
        F.col("old.size").alias("old_size"),
        F.col("new.size").alias("new_size"),
    )


def prefix_growth(inventory: DataFrame) -> DataFrame:
    """Return object count, bytes and cost per prefix and delivery, with the byte change since the previous delivery."""
    prefixes = roll_up(
        current_objects(inventory, by=["delivery_date"]),
        by=["delivery_date"],
        object_count=count_of(),
        total_bytes=sum_of("size"),
    )
    group_cols = ["prefix", "prefix_level"]
    series = fill_gaps(
        prefixes,
        group_cols,
        "delivery_date",
        delivery_dates(inventory),
        ["object_count", "total_bytes"],
    )
    previous_bytes = F.lag("total_bytes").over(
        Window.partitionBy(*group_cols).orderBy("delivery_date")
    )
    return series.withColumns(
        {
            "standard_dollars": STANDARD.storage_dollars("total_bytes"),
            "byte_change": F.col("total_bytes") - previous_bytes,
        }
    )


def observed_class_moves(inventory: DataFrame) -> DataFrame:
    """Summarize storage class transitions between deliveries per folder, with the age at transition.

    This shows which lifecycle rules are actually in effect. Age is measured at the first delivery with
    the new class, so it overstates the age at transition by up to the time between deliveries.
    Rows with a missing or invalid storage class are ignored.
    """
    version_key_cols = ["bucket", "key", "versionid", "lastmodified_ts"]
    observations = (
        parse_keyed_rows(
            inventory.filter("isdeletemarker = 'false'").filter(
                valid_storage_class().isNotNull()
            )
        )
        .groupBy(*version_key_cols, "delivery_date")
        .agg(F.min("storageclass").alias("to_class"), F.max("size").alias("size"))
    )
    # Each version has at most one row per delivery.
    from_class = F.lag("to_class").over(
        Window.partitionBy(*version_key_cols).orderBy("delivery_date")
    )
    age_days = F.datediff("delivery_date", to_calendar_date("lastmodified_ts"))
    return (
        observations.withColumn("from_class", from_class)
        .filter("from_class <> to_class AND lastmodified_ts IS NOT NULL")
        .groupBy(folder(), "from_class", "to_class")
        .agg(
            F.count("*").alias("move_count"),
            sum_or_zero("size").alias("moved_bytes"),
            F.min(age_days).alias("min_age_days"),
            F.max(age_days).alias("max_age_days"),
        )
    )


def short_lived_versions(
    inventory: DataFrame, min_storage_days: Sequence[int] = MINIMUM_STAY_DAYS
) -> DataFrame:
    """Summarize, per folder, the versions overwritten or deleted within each minimum storage duration."""
    events = (
        version_events(inventory)
        .groupBy("key", "lastmodified_ts")
        .agg(F.max("data_size").alias("size"))
    )
    versions = with_next_time(events, ["key"], "lastmodified_ts", "ended_ts").filter(
        "size IS NOT NULL"
    )
    short_lived_aggs = []
    for days in min_storage_days:
        is_short_lived = F.col("ended_ts") < F.col("lastmodified_ts") + interval_days(
            days
        )
        short_lived_aggs.append(
            F.count_if(is_short_lived).alias(f"ended_{days}d_count")
        )
        short_lived_aggs.append(
            sum_or_zero(F.when(is_short_lived, F.col("size"))).alias(
                f"ended_{days}d_bytes"
            )
        )
    return versions.groupBy(folder()).agg(
        F.count("*").alias("version_count"),
        F.sum("size").alias("version_bytes"),
        *short_lived_aggs,
    )
