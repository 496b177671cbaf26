"""Detect likely duplicate objects and near-duplicate folders by name and size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.keys import file_name, folder
from tierscope.functions.prices import STANDARD
from tierscope.operators.joins import lookup_join, get_rows_per_task, salted_join
from tierscope.operators.objects import (
    current_objects,
    latest_delivery,
    objects_with_known_size,
)
from tierscope.sources.workspace import materialize

MIN_SIMILARITY_PERCENT = 80
MIN_FOLDER_OBJECTS = 5

# The self-join of folders that share an item group is split into tiles of about this many folders per side.
TILE_FOLDERS = 1_000


def duplicate_objects(inventory: DataFrame) -> DataFrame:
    """Return groups of objects with the same file name and size, with the oldest key and the cost of the duplicates."""
    candidates = (
        objects_with_known_size(inventory)
        .withColumn("file_name", file_name())
        .filter("file_name <> '' AND size > 0")
    )
    groups = candidates.groupBy("file_name", "size").agg(
        F.count("*").alias("copy_count"),
        F.min(F.struct("lastmodified_ts", "key"))["key"].alias("original_key"),
    )
    return (
        groups.filter("copy_count > 1")
        .withColumn("extra_bytes", F.expr("size * (copy_count - 1)"))
        .withColumn("extra_dollars", STANDARD.storage_dollars("extra_bytes"))
    )


def replica_drift(inventory: DataFrame) -> DataFrame:
    """Return keys whose size differs between buckets in the latest delivery, with the smallest and largest replica.

    Such replicas are not reliable backups, and the report, which merges buckets, prices only one of the sizes.
    """
    snapshot = latest_delivery(inventory).filter("bucket IS NOT NULL")
    replicas = current_objects(snapshot, by=["bucket"]).filter("size IS NOT NULL")
    per_key = replicas.groupBy("key").agg(
        F.count("*").alias("bucket_count"),
        F.expr("min(struct(size AS min_size, bucket AS min_bucket)) AS smallest"),
        F.expr("max(struct(size AS max_size, bucket AS max_bucket)) AS largest"),
        F.max("lastmodified_ts").alias("lastmodified_ts"),
    )
    size_ranges = per_key.select(
        "key", "bucket_count", "smallest.*", "largest.*", "lastmodified_ts"
    )
    return size_ranges.filter("min_size < max_size")


def _group_shared_items(items: DataFrame) -> DataFrame:
    """Return one row per `folder` and item group (`batch`): `weight` items shared by the same `holders` folders.

    Items found in the same set of folders are interchangeable, so two copies of a huge folder reduce to one
    group. Folder sets are identified by a 128-bit digest, which avoids collecting them in a single task.
    """
    digest_aggs = [
        F.bit_xor(F.xxhash64(F.lit(seed), "folder")).alias(f"digest_{seed}")
        for seed in (1, 2)
    ]
    shared_items = (
        items.groupBy("item")
        .agg(F.count("*").alias("holders"), *digest_aggs)
        .filter("holders > 1")
    )
    item_groups = shared_items.groupBy("holders", "digest_1", "digest_2").agg(
        F.count("*").alias("weight"), F.min("item").alias("item")
    )
    memberships = lookup_join(
        items, item_groups.select("item", "holders", "weight"), ["item"]
    )
    return memberships.select(
        "folder", F.col("item").alias("batch"), "holders", "weight"
    )


def _prefix_filter_probes(
    memberships: DataFrame, sizes: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return each folder's item groups that could be the rarest one it shares with a similar folder.

    That group and those at least as frequent must together cover `threshold_pct` percent of the
    folder, or more if it is the smaller of the pair. Items unique to the folder count toward its size
    but not its coverage, which alone prunes most folders.
    """
    frequency_tiers = (
        memberships.groupBy("folder", "holders")
        .agg(F.sum("weight").alias("weight"))
        .join(sizes, "folder")
    )
    # Window partitions stay small: a folder has one row per distinct `holders` value, and there are few of those.
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("folder").orderBy(F.desc("holders"))
    )
    eligible_tiers = frequency_tiers.withColumn("reach", cumulative_weight).filter(
        f"reach * 100 >= objects * {threshold_pct}"
    )
    eligible_tiers = eligible_tiers.selectExpr(
        "folder",
        "holders",
        "objects",
        f"reach * {100 + threshold_pct} >= objects * {2 * threshold_pct} AS can_be_smaller",
    )
    return lookup_join(memberships, eligible_tiers, ["folder", "holders"])


def pairing_tasks(probes: DataFrame) -> int:
    """Return the partition count for the self-join, targeting one full tile of candidate pairs per task."""
    return max(
        1,
        math.ceil((probes.select(F.sum("holders")).first()[0] or 0) / TILE_FOLDERS**2),
    )


def _candidate_pairs(probes: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the folder pairs that share a probe and are close enough in object count to be similar."""
    tiles_per_side = F.ceil(F.col("holders") / TILE_FOLDERS)
    hashed_tile = F.pmod(F.xxhash64("folder"), tiles_per_side)
    all_tiles = F.explode(F.sequence(F.lit(0), tiles_per_side - 1))
    smaller = probes.filter("can_be_smaller").select(
        "batch",
        hashed_tile.alias("row"),
        all_tiles.alias("column"),
        F.struct("folder", "objects").alias("smaller"),
    )
    larger = probes.select(
        "batch",
        all_tiles.alias("row"),
        hashed_tile.alias("column"),
        F.struct("folder", "objects").alias("larger"),
    )
    # A tile has few input rows but many output pairs. An explicit partition count stops AQE from coalescing by size.
    join_keys = ["batch", "row", "column"]
    num_partitions = pairing_tasks(probes)
    return (
        smaller.repartition(num_partitions, *join_keys)
        .join(larger.repartition(num_partitions, *join_keys), join_keys)
        .filter("(smaller.objects, smaller.folder) < (larger.objects, larger.folder)")
        .filter(f"smaller.objects * 100 >= larger.objects * {threshold_pct}")
        .selectExpr("least(smaller, larger) AS a", "greatest(smaller, larger) AS b")
        .selectExpr(
            "a.folder AS folder_a",
            "b.folder AS folder_b",
            "a.objects AS objects_a",
            "b.objects AS objects_b",
        )
        .distinct()
    )


def join_pairs_to_item_groups(memberships: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join each pair to every item group of its `folder_a`.

    A folder's output is its pair count times its item group count. To limit skew, its pairs are hashed into
    salt buckets (`lane`) of bounded size, and the join splits a bucket further if the folder has very many groups.
    """
    pairs_per_salt = math.isqrt(get_rows_per_task(pairs))
    salt_counts = materialize(
        pairs.groupBy("folder_a").agg(
            F.ceil(F.count("*") / pairs_per_salt).alias("lanes")
        )
    )
    folder_count = salt_counts.count()
    salted_pairs = lookup_join(pairs, salt_counts, ["folder_a"], max_rows=folder_count)
    salted_pairs = salted_pairs.withColumn(
        "lane", F.pmod(F.xxhash64("folder_b"), "lanes")
    ).drop("lanes")
    groups_a = lookup_join(
        memberships.withColumnRenamed("folder", "folder_a"),
        salt_counts,
        ["folder_a"],
        max_rows=folder_count,
    )
    replicated_groups = groups_a.selectExpr(
        "folder_a", "batch", "weight", "explode(sequence(0, lanes - 1)) AS lane"
    )
    return salted_join(replicated_groups, salted_pairs, ["folder_a", "lane"])


def similar_folders(
    inventory: DataFrame,
    threshold_pct: int = MIN_SIMILARITY_PERCENT,
    min_objects: int = MIN_FOLDER_OBJECTS,
) -> DataFrame:
    """Return every folder pair that is at least `threshold_pct` percent similar, with the exact similarity.

    An item is an object's size and relative path, and similarity is the Jaccard index of the two item
    sets. Candidates come from prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), which has no false
    negatives. It probes only each folder's rarest items, so a file common to most folders generates no pairs.
    """
    objects = objects_with_known_size(inventory).select(folder(), "key", "size")
    item_key = F.concat(
        F.col("size").cast("string"),
        F.lit(":"),
        F.substr("key", F.length("folder") + 1),
    )
    items = materialize(objects.select("folder", item_key.alias("item")))
    sizes = (
        items.groupBy("folder")
        .agg(F.count("*").alias("objects"))
        .filter(F.col("objects") >= min_objects)
    )

    memberships = materialize(_group_shared_items(items))
    pairs = materialize(
        _candidate_pairs(
            materialize(_prefix_filter_probes(memberships, sizes, threshold_pct)),
            threshold_pct,
        )
    )
    groups_a = join_pairs_to_item_groups(memberships, pairs)
    groups_b = memberships.selectExpr("folder AS folder_b", "batch")
    shared_groups = groups_a.join(groups_b, ["folder_b", "batch"], "left_semi")
    overlaps = shared_groups.groupBy(*pairs.columns).agg(
        F.sum("weight").alias("shared")
    )
    union_size = F.expr("objects_a + objects_b - shared")
    return overlaps.filter(F.col("shared") * 100 >= union_size * threshold_pct).select(
        *pairs.columns, (F.col("shared") / union_size).alias("similarity")
    )
