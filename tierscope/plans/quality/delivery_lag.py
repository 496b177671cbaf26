"""Measure log delivery lag, which determines how reliable the shortest lookback window is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.parsing import delivery_time
from tierscope.functions.times import DAY_SECONDS, to_calendar_date, seconds_between
from tierscope.operators.ordered import exact_percentiles
from tierscope.operators.requests import filter_by_time
from tierscope.sources.workspace import materialize


def log_delivery_lag(
    log: DataFrame, late_threshold_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Summarise lag per request date, in seconds from each request to the timestamp in its log file's name.

    A single scan of the log produces both the file list and the lag histogram for each day.
    """
    records = filter_by_time(log).select(
        to_calendar_date("request_ts").alias("request_date"),
        "log_file",
        seconds_between(F.col("request_ts"), delivery_time()).alias("lag"),
    )
    grouped_counts = materialize(
        records.groupingSets(
            [["request_date", "log_file"], ["request_date", "lag"]],
            "request_date",
            "log_file",
            "lag",
        ).agg(F.count("*").alias("count"), (F.grouping("lag") == 0).alias("per_lag"))
    )
    daily_counts = grouped_counts.groupBy("request_date").agg(
        F.expr("sum(IF(per_lag, count, 0)) AS record_count"),
        F.count("log_file").alias("file_count"),
        F.expr("sum(IF(per_lag AND lag IS NULL, count, 0)) AS unknown_lag_count"),
        F.expr(f"sum(IF(lag > {late_threshold_seconds}, count, 0)) AS late_count"),
    )
    lag_histogram = grouped_counts.filter("lag IS NOT NULL").select(
        "request_date", "lag", "count"
    )
    lag_percentiles = exact_percentiles(
        lag_histogram, ["request_date"], "lag", {"median_lag_s": 50, "max_lag_s": 100}
    )
    return daily_counts.join(lag_percentiles.drop("count"), "request_date", "left")
