"""Graph algorithms on edge tables. The number of iterations is logarithmic in the path length.

Each iteration is materialized to the shared directory, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.operators.joins import lookup_join, get_rows_per_task, salted_join
from tierscope.sources.workspace import materialize

# Scales rows per task to edges per task: larger partitions contract more of the graph per iteration.
_EDGES_PER_ROW = 4


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return each `node` with the `root` of its connected component within each partition of `edges`.

    The root is the node with the lowest seeded hash (`rank`), so partitions tend to choose the same roots.
    """

    def find_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdfs = list(batches)
        if not pdfs:
            return
        edges_pdf = pd.concat(pdfs)
        node_ids = np.concatenate([edges_pdf["a"], edges_pdf["b"]])
        ranks = np.concatenate([edges_pdf["rank_a"], edges_pdf["rank_b"]])
        nodes = (
            pd.DataFrame({"node": node_ids, "rank": ranks})
            .drop_duplicates("node")
            .sort_values(["rank", "node"])
        )
        a, b = pd.Index(nodes["node"]).get_indexer(node_ids).reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        roots = nodes.iloc[root]
        yield pd.DataFrame(
            {
                "node": nodes["node"].values,
                "root": roots["node"].values,
                "rank": roots["rank"].values,
            }
        )

    node_type = edges.schema["a"].dataType.simpleString()
    ranked = edges.select(
        "a",
        "b",
        *[
            F.xxhash64(F.lit(seed), endpoint).alias(f"rank_{endpoint}")
            for endpoint in "ab"
        ],
    )
    return ranked.mapInPandas(
        find_roots, f"node {node_type}, root {node_type}, rank bigint"
    )


def edge_tasks(edges: DataFrame) -> int:
    """Return the number of tasks needed for each task's edges to fit in memory."""
    return max(
        1, math.ceil(edges.count() / (get_rows_per_task(edges) * _EDGES_PER_ROW))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges `a`-`b` with a `component` ID, an arbitrary node in its component.

    Each iteration counts the distinct edges, repartitions them into equal, bounded partitions regardless of
    node degree, and contracts each partition locally. A node with several local roots yields edges between
    those roots. These form the smaller graph for the next iteration, until it fits in a single partition.
    """
    edges = materialize(edges.select("a", "b").distinct())
    labels_by_iteration = []
    for seed in count():
        num_tasks = edge_tasks(edges)
        roots = _find_local_roots(edges.repartition(num_tasks), seed)
        if num_tasks == 1:
            break
        # A node has at most one root per task.
        lowest_root = F.min(F.struct("rank", "root")).over(Window.partitionBy("node"))[
            "root"
        ]
        roots = materialize(
            roots.select("node", "root", lowest_root.alias("component"))
        )
        labels_by_iteration.append(
            roots.where("root = component").select("node", "component").distinct()
        )
        edges = (
            roots.where("root <> component")
            .selectExpr("root AS a", "component AS b")
            .distinct()
        )

    labels = materialize(roots.selectExpr("node", "root AS component"))
    for iteration_labels in reversed(labels_by_iteration):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        relabelled = salted_join(iteration_labels, final_labels, ["component"], "left")
        labels = materialize(
            relabelled.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        )
    return labels


def find_chain_roots(parent_links: DataFrame) -> DataFrame:
    """Follow `parent` pointers to find each `node`'s root (`origin`) and the distance to it (`hops`).

    `parent_links` must have one row per node. Both results are null if the chain leads into a cycle. Pointer
    jumping doubles the distance per iteration, so once an iteration resolves no chain, only cycles remain.
    """
    state = materialize(
        parent_links.selectExpr(
            "node", "parent", "parent AS origin", "1L AS hops", "false AS ended"
        )
    )
    node_count = unresolved_count = state.count()
    while unresolved_count:
        jumps = state.selectExpr(
            "node AS origin",
            "origin AS next_origin",
            "hops AS next_hops",
            "ended AS next_ended",
        )
        advanced = lookup_join(
            state.where("NOT ended"), jumps, ["origin"], "left", max_rows=node_count
        ).selectExpr(
            "node",
            "parent",
            "coalesce(next_origin, origin) AS origin",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        state = materialize(state.where("ended").unionByName(advanced))
        previous_count = unresolved_count
        unresolved_count = state.where("NOT ended").count()
        if unresolved_count == previous_count:
            break
    return state.selectExpr(
        "node",
        "parent",
        "IF(ended, origin, NULL) AS origin",
        "IF(ended, hops, NULL) AS hops",
    )
