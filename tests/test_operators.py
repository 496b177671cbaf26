"""Check the shared operators against plain Python results on data skewed towards one key or node."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, get_physical_plan
from tests.rows import NOW
from tierscope.operators.graphs import (
    find_chain_roots,
    connected_components,
    edge_tasks,
)
from tierscope.operators.joins import lookup_join, salted_join
from tierscope.operators.ordered import (
    exact_percentiles,
    running_totals,
    with_next_time,
)


def skewed_df(spark):
    return spark.range(900, numPartitions=30).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 200, 7)) AS key"
    )


def lookup_df(spark):
    return spark.range(300).selectExpr("id div 2 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how):
    left_df = skewed_df(spark_at_scale)
    right_df = lookup_df(spark_at_scale)
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how),
        left_df.join(right_df, "key", how).collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark_at_scale):
    joined_df = salted_join(
        skewed_df(spark_at_scale), lookup_df(spark_at_scale), ["key"]
    )
    rows_per_partition = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
        if row.key == 0
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def test_lookup_join_broadcasts_only_within_threshold(spark, spark_at_scale):
    for session, expect_broadcast in [(spark, True), (spark_at_scale, False)]:
        plan = get_physical_plan(
            lookup_join(skewed_df(session), lookup_df(session), ["key"])
        )
        assert ("Broadcast" in plan) == expect_broadcast


def test_running_totals(spark_at_scale):
    rng = Random(1)
    order_values = [0, 1, -1, 5_000, 5_001, -5_001, 10**17, 10**17 + 1, -(10**17)]
    rows = [
        (rng.choice("aab"), rng.choice(order_values), rng.randrange(9))
        for _ in range(80)
    ]
    df = spark_at_scale.createDataFrame(
        rows, "group string, order bigint, weight bigint"
    )

    def sum_weights(group: str, below: float = math.inf) -> int:
        return sum(
            weight
            for row_group, order, weight in rows
            if row_group == group and order < below
        )

    expected = [
        (group, order, weight, sum_weights(group, order), sum_weights(group))
        for group, order, weight in rows
    ]
    assert_same_rows(running_totals(df, ["group"], "order", ["weight"]), expected)


def test_exact_percentiles_do_not_interpolate(spark):
    counts = [("a", -4, 1), ("a", 10, 98), ("a", 900, 2), ("b", 7, 1)]
    histogram_df = spark.createDataFrame(counts, "g string, v long, count long")
    result_df = exact_percentiles(
        histogram_df, ["g"], "v", {"p1": 1, "p98": 98, "p99": 99}
    )
    assert_same_rows(result_df, [("a", 101, 10, 10, 900), ("b", 1, 7, 7, 7)])


def test_with_next_time_within_and_across_hours(spark_at_scale):
    hot_key_times = sorted(
        NOW + timedelta(minutes=minutes)
        for minutes in Random(2).sample(range(-900, 900), 90)
    )
    times_by_key = {"busy": hot_key_times, "single": [NOW]}
    rows = [(key, time) for key, times in times_by_key.items() for time in times]
    df = spark_at_scale.createDataFrame(rows, "key string, time timestamp_ntz")
    expected = [
        (key, *pair)
        for key, times in times_by_key.items()
        for pair in zip(times, [*times[1:], None])
    ]
    assert_same_rows(with_next_time(df, ["key"], "time", "next"), expected)


def test_connected_components_of_long_chain_star_cycle_and_self_loop(spark_at_scale):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(120)]
    star = [("hub", f"h{n}") for n in range(100)]
    subgraphs = [
        chain,
        star + star,
        [("x", "y"), ("y", "z"), ("z", "x")],
        [("self", "self")],
    ]
    edges_df = spark_at_scale.createDataFrame(
        [edge for subgraph in subgraphs for edge in subgraph], "a string, b string"
    )
    nodes_by_component = {}
    for row in connected_components(edges_df).collect():
        nodes_by_component.setdefault(row.component, []).append(row.node)
    expected = [{node for edge in subgraph for node in edge} for subgraph in subgraphs]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_find_chain_roots_handles_long_chains_and_cycles(spark):
    chain = {f"c{n}": f"c{n - 1}" for n in range(1, 41)}
    cycle = {"x": "y", "y": "z", "z": "x", "tail": "x"}
    edges_df = spark.createDataFrame(
        [*chain.items(), *cycle.items()], "node string, parent string"
    )
    expected = [(node, parent, "c0", int(node[1:])) for node, parent in chain.items()]
    assert_same_rows(
        find_chain_roots(edges_df),
        expected + [(node, parent, None, None) for node, parent in cycle.items()],
    )


def test_edges_per_task_stay_constant_as_graph_grows(spark_at_scale):
    star_graphs = [
        spark_at_scale.range(1, count + 1).selectExpr("0L AS a", "id AS b")
        for count in (80, 400, 8_000)
    ]
    assert list(map(edge_tasks, star_graphs)) == [1, 5, 100]
    assert (
        connected_components(star_graphs[1])
        .groupBy("component")
        .count()
        .first()["count"]
        == 401
    )
