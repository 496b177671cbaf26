"""Jobs that build the report and its detail tables from a table directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierscope.functions.times import REPORTING_TIME
from tierscope.operators import objects, usage
from tierscope.plans.report import cost_report, details, variations
from tierscope.sources.tables import TableCatalog


def prefix_cost_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return size, reads and costs in five storage classes for each prefix costing at least $10 a month."""
    tables = TableCatalog(spark, data_dir)
    return cost_report.prefix_cost_report(tables.inventory, tables.log, as_of)


def prefix_base(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return usage metrics per prefix, before pricing and the cost threshold are applied."""
    tables = TableCatalog(spark, data_dir)
    return cost_report.prefix_usage(tables.inventory, tables.log, as_of)


def inventory_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live inventory rows used by the report, with parsed sizes and timestamps."""
    live_rows = objects.filter_live_rows(TableCatalog(spark, data_dir).inventory)
    return live_rows.select(
        "bucket",
        "key",
        "versionid",
        "size",
        "lastmodified_ts",
        "storageclass",
        "delivery_date",
    )


def inventory_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per live key: its newest modification time and size."""
    return objects.current_objects(TableCatalog(spark, data_dir).inventory)


def object_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each object into one row per prefix that it rolls up to."""
    return details.object_prefixes(TableCatalog(spark, data_dir).inventory)


def prefix_storage_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return size and storage costs per prefix, using only the inventory."""
    return details.prefix_storage_costs(TableCatalog(spark, data_dir).inventory)


def log_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the read requests in the log with their parsed timestamps."""
    return details.log_reads(TableCatalog(spark, data_dir).log)


def sized_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each read of an inventory object with the object's current size."""
    tables = TableCatalog(spark, data_dir)
    return details.sized_reads(tables.inventory, tables.log)


def object_read_windows(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each object's first and last read timestamps and its read count per lookback window."""
    tables = TableCatalog(spark, data_dir)
    return usage.object_usage(tables.inventory, tables.log, as_of)


def prefix_read_windows(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return each prefix's read count and bytes read per lookback window."""
    tables = TableCatalog(spark, data_dir)
    return details.prefix_read_windows(tables.inventory, tables.log, as_of)


def bucket_prefix_cost_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Build the report per bucket, treating identical keys in different buckets as distinct objects."""
    tables = TableCatalog(spark, data_dir)
    return variations.bucket_prefix_cost_report(tables.inventory, tables.log, as_of)


def prefix_class_monthly_costs(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return total monthly costs, with one row per reported prefix, storage class and lookback window."""
    tables = TableCatalog(spark, data_dir)
    return variations.prefix_class_monthly_costs(tables.inventory, tables.log, as_of)


def prefix_costs_by_rate_card(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Return the costs of each reported prefix under alternative rate cards."""
    tables = TableCatalog(spark, data_dir)
    return variations.prefix_costs_by_rate_card(
        tables.inventory, tables.log, tables.read("rate_cards"), as_of
    )
