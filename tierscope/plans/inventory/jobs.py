"""Jobs that run the inventory analyses on a directory of input tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tierscope.functions.prices import MIN_BILLED_BYTES
from tierscope.functions.times import REPORTING_TIME
from tierscope.plans.inventory import (
    bundles,
    changes,
    copies,
    folder_tree,
    restore_plan,
)
from tierscope.sources.store import Store
from tierscope.sources.tables import TableCatalog
from tierscope.sources.workspace import resolve_output_dir


def folder_tree_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every folder at any depth, with its bytes, share of its parent and rank among siblings."""
    return folder_tree.folder_tree_usage(TableCatalog(spark, data_dir).inventory)


def key_pattern_usage(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORTING_TIME
) -> DataFrame:
    """Group dated and numbered folders into datasets, with their bytes and recent reads."""
    tables = TableCatalog(spark, data_dir)
    return folder_tree.key_pattern_usage(tables.inventory, tables.log, as_of)


def stale_reported_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return objects that the report still prices but that are not live in the latest delivery."""
    return changes.stale_reported_objects(TableCatalog(spark, data_dir).inventory)


def inventory_delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objects added, removed or modified between consecutive deliveries."""
    return changes.inventory_delivery_diff(TableCatalog(spark, data_dir).inventory)


def prefix_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return object count, bytes and cost per prefix and delivery."""
    return changes.prefix_growth(TableCatalog(spark, data_dir).inventory)


def observed_class_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the storage class transitions observed in the inventory, with the age at transition."""
    return changes.observed_class_moves(TableCatalog(spark, data_dir).inventory)


def short_lived_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per folder, the data overwritten or deleted within a cold class's minimum storage duration."""
    return changes.short_lived_versions(TableCatalog(spark, data_dir).inventory)


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of objects with the same file name and size, with the cost of the duplicates."""
    return copies.duplicate_objects(TableCatalog(spark, data_dir).inventory)


def replica_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys whose replicas differ in size between buckets."""
    return copies.replica_drift(TableCatalog(spark, data_dir).inventory)


def similar_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of near-duplicate folders."""
    return copies.similar_folders(TableCatalog(spark, data_dir).inventory)


def point_in_time_restore_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    moment: datetime = restore_plan.RESTORE_POINT,
) -> DataFrame:
    """Plan the restores and deletes that roll every bucket back to `moment`, and write the `manifests` table."""
    store = Store(
        spark, resolve_output_dir(spark, output_dir, "point_in_time_restore_plan")
    )
    plan = restore_plan.restore_plan(TableCatalog(spark, data_dir).inventory, moment)
    # Partition directory names do not distinguish an empty bucket name from null.
    return store.publish(restore_plan.MANIFESTS, plan).fillna("", ["bucket"])


def small_object_bundle_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    below_bytes: int = MIN_BILLED_BYTES,
    bundle_bytes: int = bundles.BUNDLE_BYTES,
) -> DataFrame:
    """Assign small objects to bundles large enough for a cold storage class, and write the `bundle_index` table."""
    store = Store(
        spark, resolve_output_dir(spark, output_dir, "small_object_bundle_plan")
    )
    plan = bundles.bundle_plan(
        TableCatalog(spark, data_dir).inventory, below_bytes, bundle_bytes
    )
    return store.publish(bundles.BUNDLE_INDEX, plan)
