"""Bytes and storage cost per prefix, updated incrementally from the inventory stream.

Each micro-batch looks up only its own keys in the objects table and appends only the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierscope.functions.prices import STANDARD
from tierscope.operators.merge import key_partition, read_matching_rows, sum_combiner
from tierscope.operators.objects import (
    filter_live_rows,
    latest_version_per_key,
    version,
)
from tierscope.operators.rollup import count_of, roll_up, sum_of
from tierscope.sources.store import Transaction, Store, StoredTable
from tierscope.sources.workspace import materialized
from tierscope.streaming.runner import start_transactional_stream

OBJECTS = StoredTable(
    "objects",
    "key string, size bigint, lastmodified_ts timestamp_ntz, part int",
    partition_by="part",
    combine=lambda versions: latest_version_per_key(versions, by=["part"]),
)
PREFIX_TOTALS = StoredTable(
    "prefix_totals",
    "prefix string, prefix_level bigint, object_count bigint, total_bytes bigint",
    combine=sum_combiner("object_count", "total_bytes"),
)


def _apply_versions(rows: DataFrame, change: Transaction) -> None:
    with materialized(
        latest_version_per_key(rows).withColumn("part", key_partition())
    ) as batch_versions:
        stored_versions = read_matching_rows(
            change.store, OBJECTS, batch_versions, ["key"]
        )
        current_versions = stored_versions.groupBy("key").agg(
            F.max(version()).alias("known")
        )
        upserts = batch_versions.join(current_versions, "key", "left").filter(
            F.col("known").isNull() | (version() > F.col("known"))
        )
        size_delta = F.expr("coalesce(size, 0) - coalesce(known.size, 0)")
        prefix_deltas = roll_up(
            upserts,
            object_count=count_of(F.col("known").isNull()),
            total_bytes=sum_of(size_delta),
        )
        change.append(OBJECTS, upserts)
        change.append(PREFIX_TOTALS, prefix_deltas)


def start_prefix_storage(
    inventory: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains per-prefix totals from an inventory stream, ignoring stale and duplicate rows."""
    return start_transactional_stream(
        filter_live_rows(inventory).select("key", "size", "lastmodified_ts"),
        store,
        _apply_versions,
        every,
    )


def read_prefix_storage(store: Store) -> DataFrame:
    """Return the object count, bytes and monthly standard storage cost per prefix for the rows processed so far."""
    return store.read(PREFIX_TOTALS).withColumn(
        "standard_dollars", STANDARD.storage_dollars("total_bytes")
    )
