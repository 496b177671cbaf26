"""Outbound data transfer (egress) costs, which can exceed storage costs and do not depend on storage class."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import folder
from tierscope.functions.prices import DEFAULT_PRICING, PricingModel, bytes_to_gib
from tierscope.functions.times import MONTH_DAYS, days_before
from tierscope.operators.real_requests import normalize_requests
from tierscope.operators.requests import NO_VALUE, has_value, status_in, filter_by_time

DIRECT_REFERRER = "(direct)"


def billable_requests(
    log: DataFrame, inventory: DataFrame, as_of: datetime, *columns: Column | str
) -> DataFrame:
    """Return normalized requests from the last 30 days, excluding server errors (5xx). Missing keys are set to `-`."""
    billable_log = filter_by_time(
        log.filter(~F.coalesce(status_in(5), F.lit(False))),
        days_before(as_of, MONTH_DAYS),
        as_of,
    )
    requests = normalize_requests(billable_log, inventory, *columns)
    return requests.withColumn(
        "key", F.when(has_value("key"), F.col("key")).otherwise(NO_VALUE)
    )


def is_outbound(pricing: PricingModel) -> Column:
    """Return whether a request sent bytes to a known external IP address."""
    return (
        (F.col("bytessent") > 0)
        & has_value("remoteip")
        & ~F.col("remoteip").rlike(pricing.inside_addresses)
    )


def outbound_transfer_by_site(
    inventory: DataFrame,
    log: DataFrame,
    as_of: datetime,
    pricing: PricingModel = DEFAULT_PRICING,
) -> DataFrame:
    """Break down the monthly bill's transfer line item by folder and referrer site."""
    host = F.lower(F.regexp_extract("referrer", '^"https?://([A-Za-z0-9.-]+)', 1))
    site = F.when(host != "", host).otherwise(DIRECT_REFERRER).alias("site")
    return (
        billable_requests(
            log.filter(is_outbound(pricing)), inventory, as_of, site, "bytessent"
        )
        .groupBy(folder(), "site")
        .agg(
            F.count("*").alias("request_count"), F.sum("bytessent").alias("sent_bytes")
        )
        .withColumn(
            "transfer_dollars", bytes_to_gib("sent_bytes") * pricing.outbound_per_gib
        )
    )
