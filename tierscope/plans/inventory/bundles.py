"""Plan the compaction of each folder's small objects into bundles, for storage classes with a minimum billed size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.keys import folder
from tierscope.functions.prices import MIN_BILLED_BYTES
from tierscope.operators.objects import stored_objects
from tierscope.operators.ordered import exclusive_running_sums
from tierscope.sources.store import StoredTable

BUNDLE_BYTES = 2**20
BUNDLE_INDEX = StoredTable(
    "bundle_index",
    "bucket string, key string, size bigint, folder string, "
    "bundle_no bigint, byte_offset bigint, bundle_objects bigint, bundle_bytes bigint",
)


def bundle_plan(
    inventory: DataFrame,
    below_bytes: int = MIN_BILLED_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Return each non-empty object smaller than `below_bytes` with its bundle number, byte offset and bundle size.

    A folder's objects are concatenated in key order, and each is assigned to the bundle containing its first byte.
    """
    small_objects = stored_objects(inventory).filter(
        (F.col("key") != "") & F.col("size").between(1, below_bytes - 1)
    )
    with_offsets = exclusive_running_sums(
        small_objects.select("bucket", "key", "size", folder()),
        ["bucket", "folder"],
        ["key"],
        ["size"],
    )
    with_bundle_no = with_offsets.withColumn(
        "bundle_no", F.call_function("div", F.col("size_before"), F.lit(bundle_bytes))
    )
    bundle_window = Window.partitionBy("bucket", "folder", "bundle_no")
    bundle_cols = {
        "byte_offset": F.col("size_before") - F.min("size_before").over(bundle_window),
        "bundle_objects": F.count("*").over(bundle_window),
        "bundle_bytes": F.sum("size").over(bundle_window),
    }
    return with_bundle_no.withColumns(bundle_cols).drop("size_before")
