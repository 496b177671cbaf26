"""Analyses of reads over time: daily series, spikes, and how reads decline with object age and idle time.

Every window here runs over data already aggregated by day, so partition size is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.keys import folder, top_prefix
from tierscope.functions.numbers import sum_or_zero
from tierscope.functions.times import (
    QUARTER_DAYS,
    WINDOW_DAYS,
    to_calendar_date,
    days_before,
    preceding_dates,
    whole_days_between,
)
from tierscope.operators.joins import salted_join
from tierscope.operators.objects import current_objects
from tierscope.operators.ordered import fill_gaps
from tierscope.operators.requests import (
    keyed_reads,
    or_dash,
    filter_reads,
    reads_in_period,
)

TRAILING_DAYS = (7, 30)

# A spike is a day with at least SPIKE_MIN_READS reads and more than SPIKE_FACTOR times the trailing median.
SPIKE_MIN_READS = 10
SPIKE_FACTOR = 5
SPIKE_BASELINE_DAYS = 28


def daily_folder_reads(
    inventory: DataFrame,
    log: DataFrame,
    as_of: datetime,
    lookback_days: int = QUARTER_DAYS,
) -> DataFrame:
    """Return a gap-filled daily series of read counts and bytes per folder, with rolling totals."""
    dates = preceding_dates(as_of, lookback_days + max(TRAILING_DAYS) - 1)
    reads_per_key = (
        reads_in_period(log, dates[0], as_of.date())
        .groupBy("key", to_calendar_date("request_ts").alias("read_date"))
        .count()
    )
    reads_per_folder = (
        current_objects(inventory)
        .join(reads_per_key, "key", "left")
        .groupBy(folder(), "read_date")
        .agg(
            sum_or_zero("count").alias("read_count"),
            sum_or_zero(F.expr("count * size")).alias("read_bytes"),
        )
    )
    daily_series = fill_gaps(
        reads_per_folder, ["folder"], "read_date", dates, ["read_count", "read_bytes"]
    )
    folder_window = Window.partitionBy("folder").orderBy("read_date")
    rolling_totals = {
        f"{measure}_{window_days}d": F.sum(measure).over(
            folder_window.rowsBetween(1 - window_days, 0)
        )
        for window_days in TRAILING_DAYS
        for measure in ("read_count", "read_bytes")
    }
    return daily_series.withColumns(rolling_totals).filter(
        F.col("read_date") >= F.lit(dates[-lookback_days])
    )


def read_spike_days(
    log: DataFrame, as_of: datetime, lookback_days: int = QUARTER_DAYS
) -> DataFrame:
    """Return the days on which a folder's read count spiked above its baseline, with the top requester."""
    dates = preceding_dates(as_of, lookback_days + SPIKE_BASELINE_DAYS)
    daily_reads = (
        keyed_reads(log, dates[0], as_of.date())
        .groupBy(
            folder(),
            to_calendar_date("request_ts").alias("read_date"),
            or_dash("requester"),
        )
        .count()
        .groupBy("folder", "read_date")
        .agg(
            F.sum("count").alias("read_count"),
            F.expr("min(struct(-count AS order, requester)) AS top"),
        )
    )
    baseline_window = (
        Window.partitionBy("folder")
        .orderBy(F.unix_date("read_date"))
        .rangeBetween(-SPIKE_BASELINE_DAYS, -1)
    )
    # Days without reads have no row. With counts sorted descending, an out-of-range index means a median of zero.
    counts_desc = F.sort_array(
        F.collect_list("read_count").over(baseline_window), asc=False
    )
    baseline_median = F.coalesce(F.get(counts_desc, SPIKE_BASELINE_DAYS // 2), F.lit(0))
    return (
        daily_reads.withColumn("usual_count", baseline_median)
        .filter(F.col("read_date") >= F.lit(dates[-lookback_days]))
        .filter(
            f"read_count >= {SPIKE_MIN_READS} AND read_count > {SPIKE_FACTOR} * usual_count"
        )
        .selectExpr(
            "folder",
            "read_date",
            "read_count",
            "usual_count",
            "top.requester AS top_requester",
            "-top.order AS top_requester_reads",
        )
    )


def get_reads_with_object_age(
    objects: DataFrame, reads: DataFrame, skew_from: DataFrame | None = None
) -> DataFrame:
    """Join reads to their objects and add `age_days` at read time, dropping reads before the last modification."""
    joined = salted_join(
        reads.select("key", "request_ts"), objects, ["key"], skew_from=skew_from
    )
    age_days = whole_days_between(F.col("lastmodified_ts"), F.col("request_ts"))
    return joined.filter("request_ts >= lastmodified_ts").withColumn(
        "age_days", age_days
    )


def read_age_curve(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Aggregate reads by object age, with the share that a storage class transition at each age would affect."""
    reads_by_age = (
        get_reads_with_object_age(
            current_objects(inventory),
            reads_in_period(log),
            skew_from=filter_reads(log),
        )
        .groupBy(top_prefix(), "age_days")
        .agg(F.count("*").alias("read_count"), sum_or_zero("size").alias("read_bytes"))
    )
    prefix_window = Window.partitionBy("top_prefix")
    cumulative_reads = F.sum("read_count").over(
        prefix_window.orderBy(F.desc("age_days"))
    )
    return reads_by_age.withColumn(
        "share_at_or_older", cumulative_reads / F.sum("read_count").over(prefix_window)
    )


def idle_survival_curve(
    log: DataFrame, as_of: datetime, idle_days: Sequence[int] = WINDOW_DAYS
) -> DataFrame:
    """Estimate the probability that a key stays unread for each of `idle_days` after a read (Kaplan-Meier).

    Each day with a read starts an idle interval that ends on the key's next read day. Intervals still
    open on the last day are right-censored rather than dropped.
    """
    read_days = (
        keyed_reads(log, before=as_of.date())
        .select("key", to_calendar_date("request_ts").alias("day"))
        .distinct()
    )
    idle_intervals = read_days.withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("key").orderBy("day"))
    )
    end_date = F.coalesce("next_day", F.lit(days_before(as_of, 1).date()))
    duration_counts = idle_intervals.groupBy(
        top_prefix(), F.datediff(end_date, "day").alias("length")
    ).agg(F.count("*").alias("spells"), F.count("next_day").alias("ended"))
    at_risk_count = F.sum("spells").over(
        Window.partitionBy("top_prefix").orderBy(F.desc("length"))
    )
    return (
        duration_counts.withColumn("outlasting", 1 - F.col("ended") / at_risk_count)
        .withColumn("idle_days", F.explode(F.lit(list(idle_days))))
        .groupBy("top_prefix", "idle_days")
        .agg(
            F.sum("spells").alias("spell_count"),
            F.expr("sum(IF(length >= idle_days, spells, 0)) AS at_risk"),
            F.product(F.expr("IF(length <= idle_days, outlasting, 1D)")).alias(
                "survival"
            ),
        )
    )
