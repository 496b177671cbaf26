"""Select the optimal set of non-nested prefixes within a rule budget, using an exact tree knapsack.

Each subtree is summarized by its *frontier*: the maximum saving and the selected rules for each rule count
up to the limit. Frontiers propagate up one level per shuffle. Each task first merges the siblings in its
partition, so a parent receives at most one frontier per task, regardless of how many children it has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import MAX_LEVEL, parent_prefix, segment_count
from tierscope.sources.workspace import materialize

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FRONTIER_SCHEMA = (
    "bucket string, prefix string, savings array<double>, picks array<array<bigint>>"
)
_FRONTIER_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.string(),
        "prefix": pa.string(),
        "savings": pa.list_(pa.float64()),
        "picks": pa.list_(pa.list_(pa.int64())),
    }
)
_FRONTIERS_PER_BATCH = 200


class _Frontier(NamedTuple):
    savings: list[float]
    picks: list[tuple[int, ...]]


def _merge_frontiers(limit: int, one: _Frontier, other: _Frontier) -> _Frontier:
    """Merge the frontiers of two disjoint subtrees, choosing the optimal split for each rule count."""
    short, long = sorted((one, other), key=lambda frontier: len(frontier.savings))
    best_savings = np.full(
        min(len(short.savings) + len(long.savings) - 1, limit + 1), -1.0
    )
    short_counts = np.zeros(len(best_savings), int)
    long_savings = np.array(long.savings)
    for count, saving in enumerate(short.savings):
        candidate_savings = long_savings[: len(best_savings) - count] + saving
        improved_idx = np.flatnonzero(
            candidate_savings > best_savings[count : count + len(candidate_savings)]
        )
        best_savings[improved_idx + count], short_counts[improved_idx + count] = (
            candidate_savings[improved_idx],
            count,
        )
    picks = [
        long.picks[total - count] + short.picks[count]
        for total, count in enumerate(short_counts.tolist())
    ]
    return _Frontier(best_savings.tolist(), picks)


def _subtree_frontier(limit: int, rows: Iterable[dict]) -> _Frontier:
    """Compute a prefix's frontier, choosing the better of its own rule and its descendants' for each rule count."""
    descendants, prefix_rule = _Frontier([0.0, 0.0], [(), ()]), (0.0, ())
    for row in rows:
        if row["id"] is None:
            descendants = _merge_frontiers(
                limit,
                descendants,
                _Frontier(row["savings"], list(map(tuple, row["picks"]))),
            )
        else:
            prefix_rule = row["saving"], (row["id"],)
    savings, picks = zip(
        (0.0, ()),
        *[
            max(prefix_rule, option, key=itemgetter(0))
            for option in list(zip(*descendants))[1:]
        ],
    )
    cutoff = savings.index(max(savings)) + 1
    return _Frontier(list(savings[:cutoff]), list(picks[:cutoff]))


def _propagate_frontiers(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_parent_frontiers() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (bucket, parent), siblings in groupby(rows, itemgetter("bucket", "parent")):
            subtrees = (
                _subtree_frontier(limit, prefix_rows)
                for _, prefix_rows in groupby(siblings, itemgetter("prefix"))
            )
            yield {
                "bucket": bucket,
                "prefix": parent,
                **reduce(partial(_merge_frontiers, limit), subtrees)._asdict(),
            }

    frontiers = iter_parent_frontiers()
    while batch := list(islice(frontiers, _FRONTIERS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _FRONTIER_ARROW_SCHEMA)


def select_rules_within_budget(candidates: DataFrame, max_rules: int) -> DataFrame:
    """Select up to `max_rules` rows per `bucket` that maximize total `saving`, with no `prefix` nested in another."""
    if max_rules < 1:
        raise ValueError("A policy needs room for at least one rule")
    indexed = materialize(
        candidates.filter("saving > 0").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    frontiers = indexed.sparkSession.createDataFrame(
        _FRONTIER_ARROW_SCHEMA.empty_table()
    )
    # Level 0 is the bucket itself, whose prefix is null.
    for level in range(MAX_LEVEL, -1, -1):
        level_rules = indexed.filter(segment_count("prefix") == level).select(
            "bucket", "prefix", "id", "saving"
        )
        nodes = level_rules.unionByName(frontiers, allowMissingColumns=True).withColumn(
            "parent", parent_prefix("prefix")
        )
        sorted_nodes = nodes.repartition("bucket", "prefix").sortWithinPartitions(
            "bucket", "parent", "prefix"
        )
        frontiers = sorted_nodes.mapInArrow(
            partial(_propagate_frontiers, max_rules), _FRONTIER_SCHEMA
        )
    selected_ids = frontiers.select(F.explode(F.element_at("picks", -1)).alias("id"))
    return indexed.join(materialize(selected_ids), "id").drop("id")
