"""Plan a point-in-time restore of every bucket."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.times import timestamp_literal
from tierscope.operators.objects import latest_delivery_date, version_events
from tierscope.sources.store import StoredTable

# Default restore point for the `point_in_time_restore_plan` job.
RESTORE_POINT = datetime(2025, 8, 27, 12)
MANIFESTS = StoredTable(
    "manifests",
    "bucket string, key string, action string, versionid string, size bigint",
    subfolders=("bucket", "action"),
)


def restore_plan(inventory: DataFrame, restore_point: datetime) -> DataFrame:
    """Return the `action` and affected version for each bucket and key that changed since `restore_point`.

    `restore` reinstates the version current at that time, `lost` means it is missing from the latest delivery,
    and `delete` removes an object that did not exist then. Timestamp ties between versions go to a delete
    marker first, then to the greater version ID.
    """
    events = version_events(inventory.filter("bucket IS NOT NULL AND key <> ''"))
    is_marker = F.col("isdeletemarker") == "true"
    version_id = F.coalesce("versionid", F.lit(""))
    in_latest = F.bool_or(
        F.col("delivery_date") == F.lit(latest_delivery_date(inventory))
    )
    versions = events.groupBy(
        "bucket",
        "key",
        "lastmodified_ts",
        is_marker.alias("marker"),
        version_id.alias("id"),
    ).agg(F.max("size").alias("size"), in_latest.alias("kept"))
    sort_key = F.struct("lastmodified_ts", "marker", "id", "size", "kept")
    per_key = versions.groupBy("bucket", "key").agg(
        F.max(
            F.when(
                F.col("lastmodified_ts") <= timestamp_literal(restore_point), sort_key
            )
        ).alias("target"),
        F.max(F.when(F.col("kept"), sort_key)).alias("latest"),
    )
    action = F.expr(
        """CASE WHEN target.marker IS NOT FALSE THEN IF(NOT latest.marker, 'delete', NULL)
                WHEN NOT target.kept THEN 'lost'
                WHEN target <> latest THEN 'restore' END"""
    )
    with_action = per_key.withColumn("action", action).filter("action IS NOT NULL")
    with_version = with_action.withColumn(
        "version", F.expr("IF(action = 'delete', latest, target)")
    )
    return with_version.selectExpr(
        "bucket", "key", "action", "version.id AS versionid", "version.size"
    )
