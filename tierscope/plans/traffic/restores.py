"""Analysis of access to archived data: rejected reads and unused restores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.keys import folder
from tierscope.functions.times import timestamp_literal, to_calendar_date, interval_days
from tierscope.operators.real_requests import normalize_requests
from tierscope.operators.requests import is_copy_source, is_download, keyed_requests

# A restore is unused if its object is not downloaded or copied within this many days.
USE_WITHIN_DAYS = 7


def archive_restore_usage(
    inventory: DataFrame,
    log: DataFrame,
    as_of: datetime,
    use_within_days: int = USE_WITHIN_DAYS,
) -> DataFrame:
    """Summarize restores and rejected reads for each folder that has at least one of either.

    An object is identified by bucket and key, and counts as used when downloaded or copied. Its restores are
    deduplicated to the first per day, and a restore is not counted as unused before its deadline.
    `stranded_keys` counts the objects that were not restored after their last rejected read.
    """
    event_conditions = {
        "restored": F.expr(
            "operation = 'REST.POST.RESTORE' AND httpstatus IN ('200', '202')"
        ),
        "used": is_download() | is_copy_source(),
        "refused": F.expr("errorcode = 'InvalidObjectState'"),
    }
    relevant_requests = keyed_requests(
        log.filter(
            event_conditions["restored"]
            | event_conditions["used"]
            | event_conditions["refused"]
        )
    )
    requests = normalize_requests(
        relevant_requests,
        inventory,
        "request_ts",
        *[condition.alias(name) for name, condition in event_conditions.items()],
    )
    daily_activity = requests.groupBy(
        "bucket", "key", to_calendar_date("request_ts").alias("day")
    ).agg(
        F.count_if("refused").alias("refusals"),
        *[
            F.expr(f"min(IF({name}, request_ts, NULL)) AS first_{name}")
            for name in ("restored", "used")
        ],
        *[
            F.expr(f"max(IF({name}, request_ts, NULL)) AS last_{name}")
            for name in event_conditions
        ],
    )
    following_days_window = (
        Window.partitionBy("bucket", "key")
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    deadline = F.col("first_restored") + interval_days(use_within_days)
    is_used = F.expr("last_used >= first_restored") | (
        F.min("first_used").over(following_days_window) <= deadline
    )
    is_unused = (deadline <= timestamp_literal(as_of)) & ~F.coalesce(
        is_used, F.lit(False)
    )
    object_stats = (
        daily_activity.withColumn("unused", is_unused)
        .groupBy("bucket", "key")
        .agg(
            F.count("first_restored").alias("restores"),
            F.count_if("unused").alias("unused"),
            F.sum("refusals").alias("refusals"),
            F.expr(
                "max(last_restored) IS NULL OR max(last_restored) < max(last_refused) AS stranded"
            ),
        )
    )
    return (
        object_stats.filter("restores + refusals > 0")
        .groupBy(folder())
        .agg(
            F.sum("restores").alias("restore_count"),
            F.sum("unused").alias("unused_restores"),
            F.sum("refusals").alias("refused_reads"),
            F.count_if("stranded").alias("stranded_keys"),
        )
    )
