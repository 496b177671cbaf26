"""Estimate log completeness by reconciling writes against the inventory, since missing reads cannot be detected."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.numbers import sum_or_zero
from tierscope.functions.times import QUARTER_DAYS, to_calendar_date, preceding_dates
from tierscope.operators.objects import version_events
from tierscope.operators.real_requests import normalize_requests
from tierscope.operators.requests import WRITE_OPERATIONS, filter_by_time


def unlogged_writes(
    inventory: DataFrame, log: DataFrame, as_of: datetime, days: int = QUARTER_DAYS
) -> DataFrame:
    """For each recent day, count the keys written according to the inventory and those with no matching log record.

    Writes match with a tolerance of one day either way, since uploads take time and log timezone offsets
    are ignored. A low `logged_share` indicates that the day's reads are probably undercounted too.
    """
    dates = preceding_dates(as_of, days)
    inventory_writes = (
        version_events(inventory)
        .withColumn("write_date", to_calendar_date("lastmodified_ts"))
        .filter(
            F.col("data_size").isNotNull()
            & F.col("write_date").between(dates[0], dates[-1])
        )
        .groupBy("key", "write_date")
        .agg(F.max("data_size").alias("size"))
    )
    write_log = filter_by_time(
        log.filter(
            (F.col("httpstatus") == "200") & F.col("operation").isin(*WRITE_OPERATIONS)
        )
    )
    writes = normalize_requests(write_log, inventory, "request_ts")
    match_dates = F.array(
        *[F.date_add(to_calendar_date("request_ts"), offset) for offset in (-1, 0, 1)]
    )
    logged_counts = (
        writes.select("key", F.explode(match_dates).alias("write_date"))
        .groupBy("key", "write_date")
        .count()
    )
    is_unlogged = F.col("count").isNull()
    return (
        inventory_writes.join(logged_counts, ["key", "write_date"], "left")
        .groupBy("write_date")
        .agg(
            F.count("*").alias("written_keys"),
            F.count_if(is_unlogged).alias("unlogged_keys"),
            sum_or_zero(F.when(is_unlogged, F.col("size"))).alias("unlogged_bytes"),
        )
        .withColumn(
            "logged_share", F.expr("(written_keys - unlogged_keys) / written_keys")
        )
    )
