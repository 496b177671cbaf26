"""Incremental merges into stored tables, at a cost that scales with the incoming batch."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.operators.joins import broadcast_if_small
from tierscope.sources.store import (
    Transaction,
    Store,
    StoredTable,
    get_partition_values,
)
from tierscope.sources.workspace import materialized

# Number of hash partitions for per-key state. It must not change for an existing store.
NUM_KEY_PARTITIONS = 16


def key_partition() -> Column:
    """Return the hash partition of a row's `key`."""
    return F.pmod(F.xxhash64("key"), F.lit(NUM_KEY_PARTITIONS)).cast("int")


def sum_combiner(*measures: str) -> Callable[[DataFrame], DataFrame]:
    """Return a `combine` function that sums `measures` by all other columns and drops rows where every sum is 0."""

    def combine(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*df.drop(*measures).columns).agg(
            *[F.sum(name).alias(name) for name in measures]
        )
        return totals.filter(" OR ".join(f"{name} <> 0" for name in measures))

    return combine


def read_matching_rows(
    store: Store,
    table: StoredTable,
    batch: DataFrame,
    join_keys: Sequence[str],
    partitions: Collection | None = None,
) -> DataFrame:
    """Read the table's rows, as written, that match the materialized `batch` on `join_keys`.

    Only `partitions` are read, defaulting to those in the batch. A small batch is broadcast, so unmatched
    rows are filtered out without a shuffle. A large batch justifies the cost of a shuffle join.
    """
    if not store.folders(table):
        return store.read_as_written(table)
    stored = store.read_as_written(
        table, get_partition_values(table, batch) if partitions is None else partitions
    )
    return stored.join(
        broadcast_if_small(batch.select(*join_keys)), list(join_keys), "semi"
    )


def merge_partitions(
    txn: Transaction,
    table: StoredTable,
    updates: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert `updates` by rewriting the affected partitions (copy-on-write), which suits a few large batches a day.

    `combine` reduces existing and incoming rows to one row per key; `updates` must already have one row
    per key. Other partitions are neither read nor written, so the cost scales with the new data.
    """
    if not txn.store.folders(table):
        txn.append(table, updates)
        return
    with materialized(updates) as batch:
        affected_partitions = get_partition_values(table, batch)
        txn.replace(
            table,
            combine(txn.store.read(table, affected_partitions).unionByName(batch)),
            affected_partitions,
        )
