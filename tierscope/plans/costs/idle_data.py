"""Identify idle data, measure its idle time, and estimate the savings from moving it to colder storage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import folder, top_prefix
from tierscope.functions.numbers import coalesce_zero, sum_or_zero
from tierscope.functions.prices import (
    DEEP_ARCHIVE,
    INSTANT_RETRIEVAL,
    STANDARD,
    STANDARD_IA,
    bytes_to_gib,
    map_storage_class,
)
from tierscope.functions.times import (
    MONTH_DAYS,
    QUARTER_DAYS,
    WINDOW_DAYS,
    to_calendar_date,
    days_before,
    truncate_to_day,
    in_lookback_window,
)
from tierscope.operators.objects import objects_with_known_size
from tierscope.operators.requests import reads_in_period
from tierscope.operators.rollup import (
    count_of,
    max_of,
    roll_up,
    filter_topmost_prefixes,
    sum_of,
)
from tierscope.operators.usage import object_usage

# Idle days after which automatic tiering moves an object to Standard-IA, and then to Instant Retrieval.
COOL_AFTER_DAYS = 30
COLD_AFTER_DAYS = 90


def cold_prefixes(
    inventory: DataFrame, log: DataFrame, as_of: datetime, idle_days: int = QUARTER_DAYS
) -> DataFrame:
    """Return the topmost prefixes not read or modified for `idle_days`, with their Deep Archive savings.

    Nested cold prefixes are excluded, so the rows can be summed without double counting.
    """
    prefixes = roll_up(
        object_usage(inventory, log, as_of, windows=()),
        object_count=count_of(),
        total_bytes=sum_of("size"),
        last_read_ts=max_of("last_read_ts"),
        last_used_ts=max_of(F.greatest("last_read_ts", "lastmodified_ts")),
    )
    idle_prefixes = prefixes.filter(
        ~F.coalesce(in_lookback_window("last_used_ts", as_of, idle_days), F.lit(False))
    )
    saving = bytes_to_gib("total_bytes") * (
        STANDARD.storage_per_gib - DEEP_ARCHIVE.storage_per_gib
    )
    return filter_topmost_prefixes(idle_prefixes).select(
        "prefix",
        "prefix_level",
        "object_count",
        "total_bytes",
        "last_read_ts",
        saving.alias("saving_dollars"),
    )


def _recency_band(timestamp_col: str, as_of: datetime) -> Column:
    """Label a timestamp with the shortest lookback window containing it (e.g. `7d`), `older`, or `none` if null."""
    band = F.when(F.col(timestamp_col).isNull(), "none")
    for days in WINDOW_DAYS:
        band = band.when(in_lookback_window(timestamp_col, as_of, days), f"{days}d")
    return band.otherwise("older")


def age_idle_matrix(inventory: DataFrame, log: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate object counts and bytes by top-level prefix, time since modification and time since last read."""
    return (
        object_usage(inventory, log, as_of, windows=())
        .groupBy(
            top_prefix(),
            _recency_band("lastmodified_ts", as_of).alias("age_band"),
            _recency_band("last_read_ts", as_of).alias("idle_band"),
        )
        .agg(
            F.count("*").alias("object_count"), sum_or_zero("size").alias("total_bytes")
        )
    )


def _day_mask_from(day_index: Column) -> Column:
    """Return a bitmask of the days from the zero-based `day_index` to the end of the month."""
    start_bit = F.least(F.greatest(day_index, F.lit(0)), F.lit(MONTH_DAYS))
    return F.lit(1 << MONTH_DAYS) - F.call_function("shiftleft", F.lit(1), start_bit)


def _warm_day_mask(
    timestamp_col: str, month_start: datetime, idle_days: int | None
) -> Column:
    """Return a bitmask of the days of the month that start after the timestamp, by less than `idle_days` if set."""
    day_index = F.datediff(to_calendar_date(timestamp_col), F.lit(month_start.date()))
    if idle_days is None:
        return _day_mask_from(day_index + 1)
    past_midnight = (F.col(timestamp_col) > truncate_to_day(timestamp_col)).cast("int")
    return _day_mask_from(day_index + 1) - _day_mask_from(
        day_index + idle_days + past_midnight
    )


def idle_tiering_costs(
    inventory: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Simulate 30-day storage costs per folder, with idle objects moving to colder classes and back when read.

    An object's storage class is evaluated at each midnight. To avoid one row per object and day, each
    read is encoded as a 30-bit mask of the days it keeps the object warm, and masks are combined with bitwise OR.
    """
    month_start = days_before(as_of, MONTH_DAYS)
    read_masks = (
        reads_in_period(log, days_before(month_start.date(), COLD_AFTER_DAYS), as_of)
        .groupBy("key")
        .agg(
            F.bit_or(_warm_day_mask("request_ts", month_start, COOL_AFTER_DAYS)).alias(
                "read_warm"
            ),
            F.bit_or(_warm_day_mask("request_ts", month_start, COLD_AFTER_DAYS)).alias(
                "read_cool"
            ),
        )
    )
    objects = objects_with_known_size(inventory).join(read_masks, "key", "left")
    day_masks = objects.select(
        folder(),
        "size",
        _warm_day_mask("lastmodified_ts", month_start, None).alias("stored"),
        _warm_day_mask("lastmodified_ts", month_start, COOL_AFTER_DAYS)
        .bitwiseOR(coalesce_zero("read_warm"))
        .alias("warm"),
        _warm_day_mask("lastmodified_ts", month_start, COLD_AFTER_DAYS)
        .bitwiseOR(coalesce_zero("read_cool"))
        .alias("cool"),
    )
    mask_by_class = {
        STANDARD: "warm",
        STANDARD_IA: "cool & ~warm",
        INSTANT_RETRIEVAL: "~cool",
    }
    stack_args = ", ".join(
        f"'{c.name}', bit_count(stored & {mask})" for c, mask in mask_by_class.items()
    )
    return (
        day_masks.selectExpr(
            "folder",
            "size",
            f"stack({len(mask_by_class)}, {stack_args}) AS (storage_class, days)",
        )
        .filter("days > 0")
        .groupBy("folder", "storage_class")
        .agg(
            F.sum("days").alias("object_days"),
            F.sum(bytes_to_gib("size") * F.col("days")).alias("gib_days"),
        )
        .withColumn(
            "dollars",
            F.col("gib_days")
            * map_storage_class("storage_class", lambda c: c.storage_per_gib)
            / MONTH_DAYS,
        )
    )
