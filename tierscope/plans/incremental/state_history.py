"""Compact full inventory snapshots into an SCD Type 2 history, with one row per object and validity period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.operators.objects import (
    filter_delivery,
    delivery_dates,
    filter_live_rows,
)
from tierscope.sources.store import Store, StoredTable

# Periods are partitioned by end date. A delivery rewrites only the open periods, which use this sentinel date.
OPEN_END_DATE = date(9999, 12, 31)

PERIODS = StoredTable(
    "periods",
    "key string, valid_from date, valid_to date, size bigint, lastmodified_ts timestamp_ntz, storageclass string",
    partition_by="valid_to",
)
_STATE_SQL = "struct(size, lastmodified_ts, storageclass)"


def _latest_state_per_key(delivery: DataFrame) -> DataFrame:
    """Deduplicate a delivery to one `state` per key: latest time, then largest size, then class name, nulls last."""
    sort_key = F.expr(
        "struct(lastmodified_ts IS NULL, TIMESTAMP_NTZ '1970-01-01 00:00:00' - lastmodified_ts,"
        " size IS NULL, -size, storageclass IS NULL, storageclass)"
    )
    return (
        filter_live_rows(delivery)
        .groupBy("key")
        .agg(F.min_by(F.expr(_STATE_SQL), sort_key).alias("state"))
    )


def apply_delivery(store: Store, inventory: DataFrame, day: date) -> None:
    """Apply the delivery for `day`, closing periods for changed or removed objects and opening new ones.

    Reapplying a delivery is a no-op. A new delivery must be later than all those already applied.
    """
    applied_dates = store.notes.get("deliveries", [])
    if str(day) in applied_dates:
        return
    if applied_dates and str(day) < applied_dates[-1]:
        raise ValueError(
            f"The history has reached {applied_dates[-1]}; the delivery of {day} needs a new store"
        )

    open_periods = store.read(PERIODS, [OPEN_END_DATE]).selectExpr(
        "key", "valid_from", f"{_STATE_SQL} AS was"
    )
    joined = open_periods.join(
        _latest_state_per_key(filter_delivery(inventory, day)), "key", "full"
    )
    is_unchanged = F.col("was").eqNullSafe(F.col("state"))

    def build_period(state_col: str, valid_from: Column, valid_to: date) -> Column:
        return F.struct(
            valid_from.alias("valid_from"),
            F.lit(valid_to).alias("valid_to"),
            F.col(state_col).alias("state"),
        )

    closed_period = F.when(~is_unchanged, build_period("was", F.col("valid_from"), day))
    current_period = build_period(
        "state",
        F.when(is_unchanged, F.col("valid_from")).otherwise(F.lit(day)),
        OPEN_END_DATE,
    )
    periods = joined.select(
        "key", F.inline(F.array(closed_period, current_period))
    ).filter("state IS NOT NULL")
    with store.commit() as txn:
        txn.replace(
            PERIODS,
            periods.select("key", "valid_from", "valid_to", "state.*"),
            [OPEN_END_DATE],
        )
        txn.notes["deliveries"] = [*applied_dates, str(day)]


def read_history(store: Store) -> DataFrame:
    """Return all periods. `valid_to` is the first delivery date without that state, or null for an open period."""
    return store.read(PERIODS).withColumn(
        "valid_to", F.nullif("valid_to", F.lit(OPEN_END_DATE))
    )


def apply_new_deliveries(store: Store, inventory: DataFrame) -> DataFrame:
    """Apply unprocessed deliveries in date order and return the history."""
    for day in delivery_dates(inventory):
        apply_delivery(store, inventory, day)
    return read_history(store)
