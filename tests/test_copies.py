"""Tests for folder similarity, checked against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.rows import make_inventory_df, listed
from tierscope.plans.inventory import copies


@pytest.mark.parametrize("percent", [80, 55])
def test_finds_all_near_duplicate_pairs_across_tiles(spark, monkeypatch, percent):
    monkeypatch.setattr(copies, "TILE_FOLDERS", 7)
    rng = Random(7)
    originals = [
        {(f"file{n}", n % 3) for n in rng.sample(range(60), size)}
        for size in (4, 6, 12, 30)
    ]
    folders = {
        f"top/{n:02}": {item for item in rng.choice(originals) if rng.random() < 0.85}
        | {("_SUCCESS", 0)}
        for n in range(70)
    }
    for n in range(0, 70, 5):
        folders[f"top/{n:02}"].add((f"own{n}", 1))
    inventory_rows = [
        listed(f"{folder}/{name}", size)
        for folder, items in folders.items()
        for name, size in items
    ]
    edge_case_rows = [
        inventory_rows[0],
        listed("top/00/no size", None),
        listed("top/01/old", islatest="false"),
    ]

    expected = [
        (
            a,
            b,
            len(items_a),
            len(items_b),
            len(items_a & items_b) / len(items_a | items_b),
        )
        for (a, items_a), (b, items_b) in combinations(folders.items(), 2)
        if min(len(items_a), len(items_b)) >= 5
        and 100 * len(items_a & items_b) >= percent * len(items_a | items_b)
    ]
    assert len(expected) > 50
    assert_same_rows(
        copies.similar_folders(
            make_inventory_df(spark, *inventory_rows, *edge_case_rows), percent
        ),
        expected,
    )


def test_pairing_task_count_scales_with_pair_count(spark):
    group_dfs = [
        spark.range(count).select(F.lit(count).alias("holders"))
        for count in (10, 2_000, 4_000)
    ]
    assert list(map(copies.pairing_tasks, group_dfs)) == [1, 4, 16]


def test_join_spreads_skewed_folder_across_partitions(spark_at_scale):
    item_groups_df = spark_at_scale.range(3).selectExpr(
        "'hub' AS folder", "id AS batch", "1 AS weight"
    )
    pairs_df = spark_at_scale.range(2_000).selectExpr(
        "'hub' AS folder_a", "string(id) AS folder_b"
    )
    partition_sizes = (
        copies.join_pairs_to_item_groups(item_groups_df, pairs_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_sizes) == 6_000
        and max(count for _, count in partition_sizes) < 1_500
    )
