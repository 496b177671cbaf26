"""Predicates and filters for selecting requests and reads from the access log.

A *read* is any request that has a key and an operation containing GET (case-insensitive). This
includes the source side of a copy and failed requests. Log rows are not deduplicated.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.parsing import (
    prevent_inlining,
    raise_if_unparsed,
    is_in_preceding_months,
    request_time,
)
from tierscope.functions.times import timestamp_literal, to_utc

NO_VALUE = "-"
IS_READ_SQL = "key <> '' AND operation RLIKE '(?i)GET'"

# Operations that create or delete an object version.
WRITE_OPERATIONS = ("REST.PUT.OBJECT", "REST.COPY.OBJECT", "REST.POST.UPLOAD")
DELETE_OPERATION = "REST.DELETE.OBJECT"


def is_read() -> Column:
    """Return whether a log row has a key and an operation that contains GET."""
    return F.expr(IS_READ_SQL)


def is_download() -> Column:
    """Return whether a request is a successful full or ranged object download."""
    return F.col("httpstatus").isin("200", "206") & F.upper("operation").endswith(
        ".GET.OBJECT"
    )


def is_copy_source() -> Column:
    """Return whether a request is the source side of a successful copy."""
    return F.col("httpstatus").isin("200", "206") & F.upper("operation").endswith(
        ".COPY.OBJECT_GET"
    )


def has_value(column: str) -> Column:
    """Return whether a log field is populated: not null, empty or a dash."""
    return ~F.col(column).isin("", NO_VALUE)


def or_dash(column: str) -> Column:
    """Replace nulls in a log field with a dash, the log's placeholder for missing values."""
    return F.coalesce(column, F.lit(NO_VALUE)).alias(column)


def status_in(*status_classes: int) -> Column:
    """Return whether the HTTP status is a three-digit code in one of `status_classes`, such as 4 for 4xx."""
    return F.col("httpstatus").rlike(
        rf"^[{''.join(map(str, status_classes))}][0-9][0-9]\z"
    )


def filter_reads(log: DataFrame, *, strict: bool = False) -> DataFrame:
    """Filter to reads and add `request_ts`. Invalid timestamps become null, or fail the job if `strict` is set."""
    request_ts = (
        raise_if_unparsed(request_time(), "requestdatetime")
        if strict
        else request_time()
    )
    return log.filter(is_read()).withColumn("request_ts", request_ts)


def filter_by_time(
    log: DataFrame,
    since: datetime | date | None = None,
    before: datetime | date | None = None,
) -> DataFrame:
    """Add `request_ts` and keep rows with a valid timestamp from `since` (inclusive) to `before` (exclusive)."""
    # Most rows in a long log predate the window, so prune them before parsing timestamps.
    pruned = (
        log if since is None else log.filter(~is_in_preceding_months(to_utc(since)))
    )
    filtered = pruned.withColumn("request_ts", prevent_inlining(request_time())).filter(
        "request_ts IS NOT NULL"
    )
    if since is not None:
        filtered = filtered.filter(F.col("request_ts") >= timestamp_literal(since))
    if before is not None:
        filtered = filtered.filter(F.col("request_ts") < timestamp_literal(before))
    return filtered


def reads_in_period(
    log: DataFrame,
    since: datetime | date | None = None,
    before: datetime | date | None = None,
) -> DataFrame:
    """Return the reads in a time range. Listing a bucket counts as a read of the key `-`."""
    return filter_by_time(log.filter(is_read()), since, before)


def keyed_reads(
    log: DataFrame,
    since: datetime | date | None = None,
    before: datetime | date | None = None,
) -> DataFrame:
    """Return reads with an object key in a time range, for jobs with no inventory to validate keys against."""
    return reads_in_period(log.filter(has_value("key")), since, before)


def keyed_requests(log: DataFrame) -> DataFrame:
    """Return requests of any operation type that have a valid timestamp and an object key."""
    return filter_by_time(log.filter(has_value("key")))
