"""Attribute storage and reads to the owning teams, and identify unowned prefixes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.prices import STANDARD
from tierscope.operators.joins import lookup_join
from tierscope.operators.objects import current_objects
from tierscope.operators.rollup import (
    count_of,
    max_of,
    aggregate_by_leaf,
    filter_topmost_prefixes,
    sum_of,
    with_ancestors,
)
from tierscope.operators.usage import recent_object_usage

UNOWNED = "(unowned)"


def current_owners(prefix_owners: DataFrame) -> DataFrame:
    """Return the most recently assigned `team` for each registered prefix, breaking ties by highest `entry_id`."""
    assignments = prefix_owners.filter("prefix IS NOT NULL AND team IS NOT NULL")
    return assignments.groupBy("prefix").agg(
        F.max(F.struct("assigned_on", "entry_id", "team"))["team"].alias("team")
    )


def _with_owner(leaves: DataFrame, prefix_owners: DataFrame) -> DataFrame:
    """Add the `team` that owns all objects in each `leaf`, by longest prefix match, or null if there is none."""
    candidates = lookup_join(
        with_ancestors(leaves), current_owners(prefix_owners), ["prefix"], "left"
    )
    deepest_owner = F.max_by(
        "team", F.when(F.col("team").isNotNull(), F.col("prefix_level"))
    ).alias("team")
    return (
        candidates.filter("team IS NOT NULL OR prefix_level = 1")
        .groupBy(*leaves.columns)
        .agg(deepest_owner)
    )


def owner_chargeback(
    inventory: DataFrame, log: DataFrame, prefix_owners: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate objects, bytes and 30-day reads by team, attributing each object by its deepest registered prefix."""
    measures = {
        "object_count": count_of(),
        "total_bytes": sum_of("size"),
        "read_count_30d": sum_of("read_count"),
        "read_bytes_30d": sum_of("read_bytes"),
    }
    leaves = _with_owner(
        aggregate_by_leaf(recent_object_usage(inventory, log, as_of), **measures),
        prefix_owners,
    )
    team_totals = (
        leaves.fillna({"team": UNOWNED})
        .groupBy("team")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )
    return team_totals.select(
        "team",
        "object_count",
        "total_bytes",
        STANDARD.storage_dollars("total_bytes").alias("storage_dollars"),
        "read_count_30d",
        "read_bytes_30d",
    )


def unowned_prefixes(inventory: DataFrame, prefix_owners: DataFrame) -> DataFrame:
    """Return the topmost prefixes with no owned objects, which are the entries missing from `prefix_owners`."""
    leaves = aggregate_by_leaf(
        current_objects(inventory),
        objects=count_of(),
        bytes=sum_of("size"),
        written=max_of("lastmodified_ts"),
    )
    prefixes = (
        with_ancestors(_with_owner(leaves, prefix_owners))
        .groupBy("prefix", "prefix_level")
        .agg(
            F.sum("objects").alias("object_count"),
            F.sum("bytes").alias("total_bytes"),
            F.max("written").alias("last_written_ts"),
            F.count("team").alias("owned_leaves"),
        )
    )
    unowned = prefixes.filter("owned_leaves = 0").drop("owned_leaves")
    return filter_topmost_prefixes(unowned).withColumn(
        "storage_dollars", STANDARD.storage_dollars("total_bytes")
    )
