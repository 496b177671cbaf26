"""Job entry points that run the cost analyses against a directory of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierscope.functions.times import REPORTING_TIME
from tierscope.plans.costs import (
    chargeback,
    class_choice,
    idle_data,
    lifecycle_rules,
    monthly_bill,
    payback,
    policy_search,
    stored_costs,
    tiering_plan,
    transfer,
)
from tierscope.sources.tables import TableCatalog
from tierscope.sources.workspace import materialize, resolve_output_dir


def cheapest_class_per_prefix(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Find the cheapest storage class for each reported prefix, overall and among instant-access classes."""
    tables = TableCatalog(spark, data_dir)
    return class_choice.cheapest_class_per_prefix(tables.inventory, tables.log, as_of)


def cheapest_class_per_object(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Find each object's cheapest storage class and write the keys to transition to `moves`, partitioned by class."""
    tables = TableCatalog(spark, data_dir)
    recommendations = materialize(
        class_choice.cheapest_class_per_object(tables.inventory, tables.log, as_of)
    )
    class_choice.write_moves(
        recommendations,
        f"{resolve_output_dir(spark, output_dir, 'cheapest_class_per_object')}/moves",
    )
    return recommendations


def objects_stored_too_cold(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Find objects in cold storage that are read often enough for the Standard class to be cheaper."""
    tables = TableCatalog(spark, data_dir)
    return class_choice.objects_stored_too_cold(tables.inventory, tables.log, as_of)


def class_choice_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Choose each prefix's storage class from one month's reads and backtest its cost on the following month."""
    tables = TableCatalog(spark, data_dir)
    return class_choice.class_choice_backtest(tables.inventory, tables.log, as_of)


def class_choice_by_sent_bytes(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Compare each reported prefix's best storage class by actual bytes sent with the report's recommendation."""
    tables = TableCatalog(spark, data_dir)
    return class_choice.class_choice_by_sent_bytes(tables.inventory, tables.log, as_of)


def transition_payback(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Estimate the payback period for transitioning each large prefix from its current classes to each cold class."""
    tables = TableCatalog(spark, data_dir)
    return payback.transition_payback(
        tables.inventory, tables.log, as_of, tables.tariff
    )


def actual_class_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prefix's current cost from the actual storage classes of its object versions."""
    return stored_costs.actual_class_costs(TableCatalog(spark, data_dir).inventory)


def noncurrent_version_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each prefix's noncurrent versions and delete markers, which the report excludes."""
    return stored_costs.noncurrent_version_costs(
        TableCatalog(spark, data_dir).inventory
    )


def noncurrent_expiry_savings(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Estimate the savings per folder from expiring noncurrent versions after 7, 30, 90 or 365 days."""
    return stored_costs.noncurrent_expiry_savings(
        TableCatalog(spark, data_dir).inventory, as_of
    )


def small_object_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify where small objects would offset the savings of a storage class with a minimum billable size."""
    return stored_costs.small_object_overhead(TableCatalog(spark, data_dir).inventory)


def cold_prefixes(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Find the topmost prefixes idle for 90 days and estimate the savings from archiving them."""
    tables = TableCatalog(spark, data_dir)
    return idle_data.cold_prefixes(tables.inventory, tables.log, as_of)


def age_idle_matrix(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Aggregate bytes by time since modification and time since last read."""
    tables = TableCatalog(spark, data_dir)
    return idle_data.age_idle_matrix(tables.inventory, tables.log, as_of)


def idle_tiering_costs(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Simulate monthly storage costs with objects moving to colder classes after 30 and 90 idle days."""
    tables = TableCatalog(spark, data_dir)
    return idle_data.idle_tiering_costs(tables.inventory, tables.log, as_of)


def owner_chargeback(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Attribute storage and reads to teams using the `prefix_owners` table."""
    tables = TableCatalog(spark, data_dir)
    return chargeback.owner_chargeback(
        tables.inventory, tables.log, tables.read("prefix_owners"), as_of
    )


def unowned_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topmost unowned prefixes with their storage costs."""
    tables = TableCatalog(spark, data_dir)
    return chargeback.unowned_prefixes(tables.inventory, tables.read("prefix_owners"))


def monthly_bill_estimate(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Estimate each prefix's bill for the last 30 days: storage, requests, retrievals, transitions, fees and transfer."""
    tables = TableCatalog(spark, data_dir)
    return monthly_bill.monthly_bill_estimate(
        tables.inventory, tables.log, as_of, tables.tariff
    )


def outbound_transfer_by_site(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Compute egress costs by folder and referring site."""
    tables = TableCatalog(spark, data_dir)
    return transfer.outbound_transfer_by_site(
        tables.inventory, tables.log, as_of, tables.tariff
    )


def lifecycle_rule_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Estimate the transitions and savings of each proposed lifecycle rule, after resolving overlaps."""
    tables = TableCatalog(spark, data_dir)
    return lifecycle_rules.lifecycle_rule_impact(
        tables.inventory, tables.read("lifecycle_rules"), as_of
    )


def tiering_rule_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Return each top-level prefix's minimum monthly cost under non-nested rules, and write those rules to `rules`."""
    tables = TableCatalog(spark, data_dir)
    plan = tiering_plan.tiering_rule_plan(tables.inventory, tables.log, as_of)
    plan.rules.write.parquet(
        f"{resolve_output_dir(spark, output_dir, 'tiering_rule_plan')}/rules"
    )
    return plan.totals


def lifecycle_policy_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORTING_TIME,
    max_rules: int = policy_search.MAX_RULES,
) -> DataFrame:
    """Select up to `max_rules` age-based rules per bucket that minimize the expected cost over the next year.

    If `output_dir` is set, also write one JSON document per bucket under `configuration`.
    """
    tables = TableCatalog(spark, data_dir)
    policy = policy_search.lifecycle_policy_search(
        tables.inventory, tables.log, as_of, max_rules, tariff=tables.tariff
    )
    if output_dir:
        policy_search.lifecycle_configuration(policy).write.partitionBy("bucket").json(
            f"{output_dir}/configuration"
        )
    return policy
