"""Derive objects from inventory listing rows.

A listing has one row per version or delete marker, and every delivery repeats most of them. A row
is *live* if it is the latest version of its key and is not a delete marker. An *object* is a key with a
live row, deduplicated to its latest modification time, with ties broken by the largest size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.parsing import (
    modification_time,
    raise_if_unparsed,
    unsigned_number,
)
from tierscope.functions.prices import valid_storage_class

IS_LIVE_SQL = "islatest = 'true' AND isdeletemarker = 'false'"
VERSION_SQL = "struct(lastmodified_ts, IF(lastmodified_ts IS NULL, NULL, size) AS size)"


def is_live() -> Column:
    """Return whether a row is the latest version of its key and not a delete marker. Flags must match exactly."""
    return F.expr(IS_LIVE_SQL)


def parse_keyed_rows(inventory: DataFrame, *, strict: bool = False) -> DataFrame:
    """Drop rows with a null key, and parse `size` and `lastmodified_ts`.

    Invalid values become null, or fail the job if `strict` is set.
    """
    size = unsigned_number("size")
    modified = modification_time()
    if strict:
        size = raise_if_unparsed(size, "size")
        modified = raise_if_unparsed(modified, "lastmodifieddate")
    return inventory.filter("key IS NOT NULL").withColumns(
        {"size": size, "lastmodified_ts": modified}
    )


def filter_live_rows(inventory: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the parsed live rows. Filtering is per row, so a delete marker does not hide an older live row."""
    return parse_keyed_rows(inventory.filter(is_live()), strict=strict)


def version() -> Column:
    """Return a struct of a parsed row's modification time and size, whose maximum is the latest version.

    Structs compare field by field with nulls first, so `max` needs no window and aggregates map-side,
    however many rows a key has. A size is meaningless without a timestamp, so it is set to null.
    """
    return F.expr(VERSION_SQL)


def latest_version_per_key(
    df: DataFrame, *extra_aggs: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate parsed rows to the latest version of each key, also computing any `extra_aggs`."""
    latest = df.groupBy(*by, "key").agg(F.max(version()).alias("newest"), *extra_aggs)
    return latest.select(
        *by,
        "key",
        "newest.size",
        "newest.lastmodified_ts",
        *latest.columns[len(by) + 2 :],
    )


def current_objects(
    inventory: DataFrame, *, by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return one row per object: `key`, `size`, `lastmodified_ts`. `by` lists additional grouping columns."""
    return latest_version_per_key(filter_live_rows(inventory, strict=strict), by=by)


def objects_with_known_size(inventory: DataFrame) -> DataFrame:
    """The objects whose size, and so whose modification time, is known."""
    return current_objects(inventory).filter("size IS NOT NULL")


def delivery_dates(inventory: DataFrame) -> list[date]:
    """Return the sorted inventory delivery dates. There is at most one delivery per calendar day."""
    return sorted(
        row[0] for row in inventory.select("delivery_date").distinct().collect()
    )


def latest_delivery_date(inventory: DataFrame) -> date | None:
    """Return the latest delivery date, or `None` if there are no deliveries."""
    return inventory.agg(F.max("delivery_date")).first()[0]


def filter_delivery(inventory: DataFrame, delivery_date: date | None) -> DataFrame:
    """Return the rows of one delivery. The date is a literal, so the scan can prune all other deliveries."""
    return inventory.filter(F.col("delivery_date") == F.lit(delivery_date))


def latest_delivery(inventory: DataFrame) -> DataFrame:
    """Return the rows of the latest delivery."""
    return filter_delivery(inventory, latest_delivery_date(inventory))


def stored_objects(inventory: DataFrame) -> DataFrame:
    """Return the latest delivery's objects of known size per `bucket`, with their `storageclass` or null."""
    live_rows = filter_live_rows(
        latest_delivery(inventory).filter("bucket IS NOT NULL")
    )
    latest_storage_class = F.max(F.struct(version(), valid_storage_class()))[
        "storageclass"
    ].alias("storageclass")
    return latest_version_per_key(
        live_rows, latest_storage_class, by=["bucket"]
    ).filter("size IS NOT NULL")


def version_events(inventory: DataFrame) -> DataFrame:
    """Return all timestamped versions and delete markers, including noncurrent ones, without deduplicating.

    `data_size` is the size of a version (0 if unknown) and null for a delete marker.
    """
    parsed = parse_keyed_rows(inventory.filter("isdeletemarker IN ('true', 'false')"))
    data_size = F.expr("IF(isdeletemarker = 'false', coalesce(size, 0), NULL)")
    return parsed.withColumn("data_size", data_size).filter(
        "lastmodified_ts IS NOT NULL"
    )
