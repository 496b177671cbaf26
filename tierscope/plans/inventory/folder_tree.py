"""Storage usage by folder at any depth, and by datasets grouped on their path pattern."""

from __future__ import annotations

import string
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import directory, file_name, parent_prefix
from tierscope.functions.numbers import safe_divide, sum_or_zero
from tierscope.operators.objects import current_objects
from tierscope.operators.ordered import running_totals
from tierscope.operators.rollup import (
    count_of,
    aggregate_by_leaf,
    sum_of,
    with_ancestors,
)
from tierscope.operators.usage import recent_object_usage
from tierscope.sources.workspace import materialize

# Siblings of equal size are salted across this many buckets to avoid skew.
_TIE_BUCKETS = 256


def _aggregate_by_path(inventory: DataFrame) -> DataFrame:
    leaves = aggregate_by_leaf(
        current_objects(inventory),
        max_level=None,
        objects=count_of(),
        bytes=sum_of("size"),
    )
    return (
        with_ancestors(leaves)
        .groupBy(F.col("prefix").alias("path"), F.col("prefix_level").alias("depth"))
        .agg(
            F.sum("objects").alias("object_count"),
            F.sum("bytes").alias("total_bytes"),
            sum_or_zero(F.expr("IF(prefix = leaf, bytes, 0)")).alias("direct_bytes"),
        )
    )


def folder_tree_usage(inventory: DataFrame) -> DataFrame:
    """Return every folder at any depth, with its bytes, share of its parent and rank among its siblings.

    A folder may have millions of children, too many to rank in one window partition. Siblings are instead
    aggregated by size, and running totals over the aggregates give both the rank and the parent's bytes.
    """
    paths = materialize(_aggregate_by_path(inventory)).withColumns(
        {
            "parent": parent_prefix("path"),
            # Depth distinguishes the root's children from those of the folder with an empty name.
            "family": F.coalesce(parent_prefix("path"), F.lit("")),
            "order": -F.col("total_bytes"),
            "slice": F.pmod(F.xxhash64("path"), F.lit(_TIE_BUCKETS)),
        }
    )
    group_cols = ["depth", "family", "order", "slice"]
    children = paths.select(
        *group_cols, F.lit(1).alias("siblings"), F.col("total_bytes").alias("bytes")
    )
    # Files directly in a folder count toward its total bytes, but are not ranked with its subfolders.
    direct_files = paths.filter("direct_bytes > 0").selectExpr(
        "depth + 1 AS depth",
        "path AS family",
        "0 AS order",
        "0 AS slice",
        "0 AS siblings",
        "direct_bytes AS bytes",
    )
    size_groups = (
        children.unionByName(direct_files)
        .groupBy(*group_cols)
        .agg(F.sum("siblings").alias("siblings"), F.sum("bytes").alias("bytes"))
    )
    ranks = running_totals(
        size_groups, ["depth", "family"], "order", ["siblings", "bytes"]
    )
    return paths.join(ranks, group_cols).select(
        "path",
        "depth",
        "parent",
        "object_count",
        "total_bytes",
        "direct_bytes",
        safe_divide("total_bytes", "bytes_total").alias("parent_share"),
        (F.col("siblings_before") + 1).alias("sibling_rank"),
    )


def key_pattern_usage(
    inventory: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate bytes and 30-day reads by directory pattern (numbers replaced with `#`) and file extension."""
    basename = file_name()
    extension = F.when(
        basename.contains("."), F.substring_index(basename, ".", -1)
    ).otherwise("")
    directories = (
        recent_object_usage(inventory, log, as_of)
        .groupBy(
            directory().alias("directory"),
            F.translate(
                extension, string.ascii_uppercase, string.ascii_lowercase
            ).alias("extension"),
        )
        .agg(
            F.count("*").alias("objects"),
            sum_or_zero("size").alias("bytes"),
            F.sum("read_count").alias("read_count"),
            F.sum("read_bytes").alias("read_bytes"),
        )
    )
    return directories.groupBy(
        F.regexp_replace("directory", "[0-9]+", "#").alias("pattern"), "extension"
    ).agg(
        F.sum("objects").alias("object_count"),
        F.count("*").alias("directory_count"),
        F.sum("bytes").alias("total_bytes"),
        F.sum("read_count").alias("read_count_30d"),
        F.sum("read_bytes").alias("read_bytes_30d"),
    )
