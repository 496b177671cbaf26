"""Forecasts of daily reads per folder and storage size per prefix."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import folder
from tierscope.functions.numbers import coalesce_zero
from tierscope.functions.prices import STANDARD
from tierscope.functions.times import QUARTER_DAYS, to_calendar_date
from tierscope.operators.objects import current_objects, delivery_dates
from tierscope.operators.requests import keyed_reads
from tierscope.operators.rollup import count_of, roll_up, sum_of

FORECAST_DAYS = 14
# Lookback periods for the medians that estimate the recent level (days) and weekly seasonality (weeks).
LEVEL_DAYS = 21
PATTERN_WEEKS = 9


def forecast_folder_reads(
    log: DataFrame, start_date: date, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return forecast and actual daily reads per folder for `days` days from `start_date`.

    The forecast averages the median of recent days, which tracks level shifts, and the same-weekday
    median, which captures weekly jobs. Medians are robust to one-off scans and minimise absolute
    error. Only reads before `start_date` contribute to the forecast.
    """
    grouped_reads = keyed_reads(log, before=start_date + timedelta(days=days)).groupBy(
        folder(),
        F.datediff(to_calendar_date("request_ts"), F.lit(start_date)).alias("day"),
    )
    in_window_entry = F.when(
        F.col("day") >= -7 * PATTERN_WEEKS, F.struct("day", "count")
    )
    folder_reads = (
        grouped_reads.count()
        .groupBy("folder")
        .agg(
            F.map_from_entries(F.collect_list(in_window_entry)).alias("reads"),
            F.min("day").alias("first_day"),
        )
        .filter("first_day < 0")
    )

    def get_read_count(day_offset: Column) -> Column:
        return coalesce_zero(F.try_element_at("reads", day_offset))

    def get_median_reads(day_offsets: Column, num_days: int) -> Column:
        return F.array_sort(F.transform(day_offsets, get_read_count))[num_days // 2]

    weekday_offset = F.col("day") % 7
    same_weekdays = F.sequence(
        weekday_offset - 7 * PATTERN_WEEKS, weekday_offset - 7, F.lit(7)
    )
    return (
        folder_reads.withColumn(
            "level",
            get_median_reads(F.sequence(F.lit(-LEVEL_DAYS), F.lit(-1)), LEVEL_DAYS),
        )
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .select(
            "folder",
            F.date_add(F.lit(start_date), "day").alias("read_date"),
            (
                (F.col("level") + get_median_reads(same_weekdays, PATTERN_WEEKS)) / 2
            ).alias("forecast_reads"),
            get_read_count(F.col("day")).alias("actual_reads"),
        )
    )


def forecast_prefix_storage(
    inventory: DataFrame, as_of: datetime, days_ahead: int = QUARTER_DAYS
) -> DataFrame:
    """Fit a least-squares trend to each current prefix's size across deliveries and extrapolate `days_ahead` days.

    All prefixes share the same dates, so the slope and mean are weighted sums of object sizes and roll
    up additively. Integer weights ensure that a constant-size prefix has a slope of exactly 0.
    """
    dates = delivery_dates(inventory) or [as_of.date()]
    num_dates = len(dates)
    offsets = [(day - dates[-1]).days for day in dates]
    slope_denominator = (
        num_dates * sum(offset**2 for offset in offsets) - sum(offsets) ** 2
    )
    weight = num_dates * F.datediff("delivery_date", F.lit(dates[-1])).cast(
        "bigint"
    ) - sum(offsets)
    size = F.col("size").cast("decimal(20,0)")
    is_current = F.col("delivery_date") == F.lit(dates[-1])
    prefix_totals = roll_up(
        current_objects(inventory, by=["delivery_date"]),
        current_objects=count_of(is_current),
        current_bytes=sum_of(F.when(is_current, F.col("size"))),
        summed=sum_of(size),
        weighted=sum_of(size * weight),
    )
    slope = F.col("weighted").cast("double") / (slope_denominator or 1)
    days_from_mean = (
        (as_of.date() - dates[-1]).days + days_ahead - sum(offsets) / num_dates
    )
    forecast = F.greatest(
        F.col("summed").cast("double") / num_dates + slope * days_from_mean, F.lit(0.0)
    )
    return prefix_totals.filter("current_objects > 0").select(
        "prefix",
        "prefix_level",
        "current_bytes",
        slope.alias("bytes_per_day"),
        forecast.alias("forecast_bytes"),
        STANDARD.storage_dollars(forecast).alias("forecast_dollars"),
    )
