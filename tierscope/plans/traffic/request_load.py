"""Analyses of all request types: operation mix, peak rates and latency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.keys import segment_count
from tierscope.functions.numbers import sum_or_zero
from tierscope.functions.parsing import unsigned_number
from tierscope.functions.times import (
    DAY_SECONDS,
    to_calendar_date,
    epoch_seconds,
    floor_to_multiple,
    from_epoch_seconds,
)
from tierscope.operators.ordered import exact_percentiles
from tierscope.operators.requests import (
    NO_VALUE,
    keyed_requests,
    or_dash,
    status_in,
    filter_by_time,
)
from tierscope.operators.rollup import with_prefixes
from tierscope.sources.workspace import materialize

PEAK_SECONDS = 60

# Exclusive upper bound of each size band, in bytes; larger objects are `huge`.
SIZE_BANDS = {"small": 2**17, "medium": 2**27, "large": 2**32}
LATENCY_PERCENTS = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}


def request_mix_totals(log: DataFrame) -> DataFrame:
    """Aggregate requests, errors and bytes sent by month, bucket and operation, with subtotals.

    `detail` is the number of dimensions a row is grouped by. The log is pre-aggregated per
    requester, so the rollup expands only the aggregated rows.
    """
    dimensions = ["month", "bucket_name", "operation"]
    measures = {
        "request_count": F.count("*"),
        "client_errors": F.count_if(status_in(4)),
        "server_errors": F.count_if(status_in(5)),
        "sent_bytes": sum_or_zero("bytessent"),
    }
    requester_totals = (
        filter_by_time(log)
        .groupBy(
            F.trunc(to_calendar_date("request_ts"), "month").alias("month"),
            or_dash("bucket_name"),
            or_dash("operation"),
            F.nullif("requester", F.lit(NO_VALUE)).alias("requester"),
        )
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .withColumn("month", F.expr("left(CAST(month AS STRING), 7)"))
    )
    totals = requester_totals.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("detail"),
        *[F.sum(name).alias(name) for name in measures],
        F.count_distinct("requester").alias("requester_count"),
    )
    return totals.select("detail", *dimensions, *measures, "requester_count")


def prefix_peak_request_rate(log: DataFrame) -> DataFrame:
    """Return each prefix's peak request count per second and per 60-second sliding window.

    Requests are counted per second, and the sliding sum is partitioned by day. The first minute of each
    day is replicated into the previous day's partition, so windows that cross midnight are complete.
    """
    requests = keyed_requests(log).select(
        "key", "httpstatus", epoch_seconds("request_ts").alias("second")
    )
    counts_per_second = (
        with_prefixes(requests)
        .groupBy("prefix", "second")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("httpstatus") == "503").alias("throttled"),
        )
    )
    request_day = floor_to_multiple(F.col("second"), DAY_SECONDS)
    earliest_day = floor_to_multiple(F.col("second") - (PEAK_SECONDS - 1), DAY_SECONDS)
    counts_with_overlap = counts_per_second.withColumn(
        "day", F.explode(F.sequence(earliest_day, request_day, F.lit(DAY_SECONDS)))
    )

    def get_cumulative_requests(seconds_ahead: int) -> Column:
        day_window = Window.partitionBy("prefix", "day").orderBy("second")
        return F.sum("requests").over(
            day_window.rangeBetween(Window.unboundedPreceding, seconds_ahead)
        )

    sliding_counts = counts_with_overlap.withColumn(
        "in_span",
        get_cumulative_requests(PEAK_SECONDS - 1)
        - get_cumulative_requests(0)
        + F.col("requests"),
    )
    peaks = (
        sliding_counts.filter(F.col("day") == request_day)
        .groupBy("prefix")
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("throttled").alias("throttled_count"),
            F.max("requests").alias("peak_per_second"),
            F.expr("max(struct(in_span, -second AS earliness)) AS peak"),
        )
    )
    return peaks.select(
        "prefix",
        segment_count("prefix").cast("bigint").alias("prefix_level"),
        "request_count",
        "throttled_count",
        "peak_per_second",
        F.col("peak.in_span").alias("peak_per_minute"),
        from_epoch_seconds(-F.col("peak.earliness")).alias("peak_minute_start"),
    )


def request_latency_percentiles(log: DataFrame) -> DataFrame:
    """Compute exact latency percentiles of successful requests, by operation and object size."""
    size_band = F.when(F.col("objectsize").isNull(), "unknown")
    for name, upper_bound in SIZE_BANDS.items():
        size_band = size_band.when(F.col("objectsize") < upper_bound, name)
    histogram = (
        log.filter("operation IS NOT NULL AND httpstatus IN ('200', '206')")
        .groupBy(
            "operation",
            size_band.otherwise("huge").alias("size_band"),
            unsigned_number("totaltime").alias("millis"),
        )
        .count()
        .filter("millis IS NOT NULL")
    )
    percentiles = exact_percentiles(
        materialize(histogram), ["operation", "size_band"], "millis", LATENCY_PERCENTS
    )
    return percentiles.withColumnRenamed("count", "request_count")
