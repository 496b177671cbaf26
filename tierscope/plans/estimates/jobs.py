"""Job entry points that compute estimates from the tables in a data directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierscope.functions.times import REPORTING_TIME
from tierscope.plans.estimates import hot_keys, reach, sizes
from tierscope.sources.store import Store
from tierscope.sources.tables import TableCatalog
from tierscope.sources.workspace import resolve_output_dir


def approx_prefix_reach(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Estimate the number of distinct keys and client IP addresses in each prefix's reads."""
    return reach.approx_prefix_reach(TableCatalog(spark, data_dir).log, as_of)


def approx_rolling_keys_read(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Persist daily summaries and estimate the distinct keys read over rolling 7-day and 30-day windows."""
    store = Store(
        spark, resolve_output_dir(spark, output_dir, "approx_rolling_keys_read")
    )
    return reach.rolling_keys_read(
        reach.store_daily_keys(store, TableCatalog(spark, data_dir).log), as_of
    )


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of object size for each prefix."""
    return sizes.approx_size_quantiles(TableCatalog(spark, data_dir).inventory)


def size_weighted_object_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small size-weighted sample of objects for estimating any prefix's total bytes."""
    return sizes.size_weighted_object_sample(TableCatalog(spark, data_dir).inventory)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that each account for at least 0.1% of all reads."""
    return hot_keys.approx_hot_keys(TableCatalog(spark, data_dir).log)
