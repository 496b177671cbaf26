"""Deduplicate and normalize requests so that recommendations and bills do not treat active objects as idle.

The report counts raw log rows. However, the log contains duplicate records and percent-encodes
keys with spaces or other special characters, while inventory keys are not encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.parsing import percent_decoded
from tierscope.operators.joins import lookup_join
from tierscope.sources.schemas import LOG_COLUMNS


def _record_hash() -> Column:
    """Hash all fields of a log record. Each field gets a null indicator because xxhash64 skips nulls."""
    fields = ", ".join(f"{name}, {name} IS NULL" for name in LOG_COLUMNS)
    return F.expr(f"xxhash64({fields})").alias("record")


def deduplicate_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate log rows on all 24 fields and select `columns`."""
    return requests.select(_record_hash(), *columns).distinct().drop("record")


def normalize_requests(
    requests: DataFrame, inventory: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate log rows and return `bucket`, the normalized `key` and any additional `columns`.

    Keys are percent-decoded once, unless they already appear in the inventory or cannot be decoded.
    """
    inventory_keys = (
        inventory.filter(F.col("key").contains("%"))
        .select("key", F.lit(True).alias("is_listed"))
        .distinct()
    )
    hashed = requests.select(
        _record_hash(), F.col("bucket_name").alias("bucket"), "key", *columns
    )
    decoded_key = F.when(
        F.col("key").contains("%") & F.col("is_listed").isNull(), percent_decoded("key")
    )
    normalized = lookup_join(hashed, inventory_keys, ["key"], "left").withColumn(
        "key", F.coalesce(decoded_key, "key")
    )
    return normalized.drop("is_listed").distinct().drop("record")
