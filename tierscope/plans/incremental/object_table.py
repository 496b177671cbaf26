"""Incrementally maintain the object table (one row per key) without rereading old deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.operators.objects import (
    filter_delivery,
    delivery_dates,
    latest_delivery_date,
    filter_live_rows,
    latest_version_per_key,
    version,
)
from tierscope.operators.requests import (
    DELETE_OPERATION,
    WRITE_OPERATIONS,
    filter_by_time,
)
from tierscope.sources.store import Store, StoredTable

OBJECTS = StoredTable(
    "objects",
    "key string, size bigint, lastmodified_ts timestamp_ntz, first_delivery date, last_delivery date",
)
ROLLED_FORWARD = StoredTable(
    "rolled_forward",
    "key string, size bigint, lastmodified_ts timestamp_ntz, source string",
)


def merged_deliveries(store: Store) -> list[date]:
    """Return the delivery dates already merged into the object table, in ascending order."""
    return [date.fromisoformat(day) for day in store.notes.get("deliveries", [])]


def merge_deliveries(store: Store, inventory: DataFrame, dates: Sequence[date]) -> None:
    """Upsert the rows delivered on `dates` into the object table and record the dates in the same commit.

    The merge uses only min and max aggregates, so it is idempotent and independent of delivery order.
    A delivery contains nearly every key, so the whole table is rewritten.
    """
    updates = filter_live_rows(
        inventory.filter(F.col("delivery_date").isin(*dates))
    ).selectExpr(
        "key",
        "size",
        "lastmodified_ts",
        "delivery_date AS first_delivery",
        "delivery_date AS last_delivery",
    )
    merged = latest_version_per_key(
        store.read(OBJECTS).unionByName(updates),
        F.min("first_delivery").alias("first_delivery"),
        F.max("last_delivery").alias("last_delivery"),
    )
    with store.commit() as txn:
        txn.replace(OBJECTS, merged)
        txn.notes["deliveries"] = sorted(
            {*map(str, dates), *store.notes.get("deliveries", [])}
        )


def merge_new_deliveries(
    store: Store, inventory: DataFrame, *, together: bool = False
) -> DataFrame:
    """Merge unprocessed deliveries and return the object table.

    One commit per delivery minimizes the work lost on failure; with `together`, the table is rewritten only once.
    """
    pending_dates = sorted(
        set(delivery_dates(inventory)) - set(merged_deliveries(store))
    )
    batches = (
        [pending_dates]
        if together and pending_dates
        else [[day] for day in pending_dates]
    )
    for dates in batches:
        merge_deliveries(store, inventory, dates)
    return store.read(OBJECTS)


def roll_forward(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Return the latest inventory snapshot with subsequently logged writes and deletes applied.

    A single aggregation per key resolves inventory versions and logged changes. Logged changes take
    precedence over the inventory; ties go to the later timestamp, then a delete, then the larger size.
    """
    snapshot_date = latest_delivery_date(inventory)
    snapshot = filter_live_rows(filter_delivery(inventory, snapshot_date)).select(
        "key", version().alias("listed")
    )
    snapshot = snapshot.selectExpr(
        "key",
        "false AS logged",
        "listed.lastmodified_ts",
        "false AS deleted",
        "listed.size",
    )

    succeeded = log.filter("key <> '' AND httpstatus IN ('200', '204')")
    changes = filter_by_time(
        succeeded.filter(F.col("operation").isin(DELETE_OPERATION, *WRITE_OPERATIONS)),
        snapshot_date,
    )
    updates = changes.filter(F.lit(snapshot_date is not None)).selectExpr(
        "key",
        "true AS logged",
        "request_ts AS lastmodified_ts",
        f"operation = '{DELETE_OPERATION}' AS deleted",
        "objectsize AS size",
    )
    return (
        snapshot.unionByName(updates)
        .groupBy("key")
        .agg(
            F.max(F.struct("logged", "lastmodified_ts", "deleted", "size")).alias(
                "last"
            )
        )
        .filter("NOT last.deleted")
        .selectExpr(
            "key",
            "last.size",
            "last.lastmodified_ts",
            "IF(last.logged, 'log', 'inventory') AS source",
        )
    )


def publish_rolled_forward(
    store: Store, inventory: DataFrame, log: DataFrame
) -> DataFrame:
    """Overwrite the stored rolled-forward snapshot and return the new one."""
    return store.publish(ROLLED_FORWARD, roll_forward(inventory, log))
