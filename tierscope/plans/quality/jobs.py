"""Jobs that run the data quality checks on a table directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierscope.functions.times import REPORTING_TIME
from tierscope.plans.quality import (
    delivery_lag,
    log_coverage,
    owner_register,
    validation,
)
from tierscope.sources.tables import TableCatalog
from tierscope.sources.workspace import resolve_output_dir


def inventory_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count inventory rows by validation result and write the `clean` and `quarantine` tables."""
    job_dir = resolve_output_dir(spark, output_dir, "inventory_validation")
    return validation.validate_inventory(
        TableCatalog(spark, data_dir).inventory,
        f"{job_dir}/clean",
        f"{job_dir}/quarantine",
    )


def access_log_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count valid and invalid raw log lines per file and write the invalid lines to `quarantine`."""
    job_dir = resolve_output_dir(spark, output_dir, "access_log_validation")
    return validation.validate_log_lines(
        TableCatalog(spark, data_dir).read("access_log_lines"), f"{job_dir}/quarantine"
    )


def log_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily log delivery lag statistics."""
    return delivery_lag.log_delivery_lag(TableCatalog(spark, data_dir).log)


def unlogged_writes(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Estimate daily log completeness from writes that appear in the inventory but not in the log."""
    tables = TableCatalog(spark, data_dir)
    return log_coverage.unlogged_writes(tables.inventory, tables.log, as_of)


def owner_register_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which entries in the prefix owner register are active and why the others are not."""
    tables = TableCatalog(spark, data_dir)
    return owner_register.owner_register_audit(
        tables.inventory, tables.read("prefix_owners")
    )
