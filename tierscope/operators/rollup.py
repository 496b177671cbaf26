"""Aggregate objects or requests at every level of the prefix hierarchy."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import (
    MAX_LEVEL,
    deepest_level,
    deepest_prefix,
    parent_prefix,
    prefix_at,
    segment_count,
)
from tierscope.functions.numbers import coalesce_zero, sum_or_zero
from tierscope.operators.joins import salted_join
from tierscope.sources.workspace import materialize


class Measure(NamedTuple):
    """A two-stage aggregate: a partial aggregation over rows and a function that combines the partial results."""

    of_rows: Column
    combine: Callable[[str], Column]


def count_of(condition: Column | None = None) -> Measure:
    """Build a measure that counts all rows, or only those matching `condition`."""
    return Measure(F.count("*") if condition is None else F.count_if(condition), F.sum)


def sum_of(column: Column | str) -> Measure:
    """Build a sum measure that treats nulls as 0."""
    return Measure(sum_or_zero(column), F.sum)


def nullable_sum_of(column: Column | str) -> Measure:
    """Build a sum measure that ignores nulls and is null if all values are null."""
    return Measure(F.sum(column), F.sum)


def min_of(column: Column | str) -> Measure:
    """Build a minimum measure that ignores nulls."""
    return Measure(F.min(column), F.min)


def max_of(column: Column | str) -> Measure:
    """Build a maximum measure that ignores nulls."""
    return Measure(F.max(column), F.max)


def _explode_prefixes(df: DataFrame, path_col: str, depth: Column) -> DataFrame:
    exploded = df.withColumn(
        "prefix_level", F.explode(F.sequence(F.lit(1).cast("bigint"), depth))
    )
    return exploded.withColumn("prefix", prefix_at(path_col, F.col("prefix_level")))


def with_prefixes(df: DataFrame, max_level: int | None = MAX_LEVEL) -> DataFrame:
    """Explode each row into one row per `prefix` and `prefix_level` of its `key`."""
    return _explode_prefixes(df, "key", deepest_level("key", max_level))


def with_ancestors(df: DataFrame, path_col: str = "leaf") -> DataFrame:
    """Explode each row into one row per `prefix` and `prefix_level`, from level 1 through the prefix in `path_col`."""
    return _explode_prefixes(df, path_col, segment_count(path_col))


def aggregate_by_leaf(
    df: DataFrame,
    *,
    by: Sequence[str] = (),
    max_level: int | None = MAX_LEVEL,
    **measures: Measure,
) -> DataFrame:
    """The measures per `leaf`, the deepest prefix of a row's `key`."""
    grouped = df.groupBy(*by, deepest_prefix("key", max_level).alias("leaf"))
    return grouped.agg(
        *[measure.of_rows.alias(name) for name, measure in measures.items()]
    )


def roll_up(
    df: DataFrame,
    *,
    by: Sequence[str] = (),
    max_level: int | None = MAX_LEVEL,
    **measures: Measure,
) -> DataFrame:
    """Aggregate the measures by `prefix` and `prefix_level`, over all rows whose `key` is under the prefix.

    Rows are pre-aggregated by leaf prefix, and only those results are exploded to their ancestors.
    Both stages use map-side aggregation, so a heavily skewed prefix adds no extra cost.
    """
    leaves = aggregate_by_leaf(df, by=by, max_level=max_level, **measures)
    grouped = with_ancestors(leaves).groupBy(*by, "prefix", "prefix_level")
    return grouped.agg(
        *[measure.combine(name).alias(name) for name, measure in measures.items()]
    )


def filter_topmost_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep the rows whose `prefix` has no parent in the input."""
    materialized = materialize(prefixes)
    children = materialized.withColumn("parent", parent_prefix("prefix"))
    return salted_join(
        children, materialized.selectExpr("prefix AS parent"), ["parent"], "left_anti"
    ).drop("parent")


def aggregate_bottom_up(
    tree: DataFrame,
    value_col: str,
    propagate: Callable[[Column, Column], Column],
    *,
    by: Sequence[str] = (),
    max_level: int = MAX_LEVEL,
) -> DataFrame:
    """Aggregate the prefix tree bottom-up, computing a value for each prefix from its children.

    `tree` must have a `prefix` and a numeric `value_col`. Each prefix contributes `propagate(value, below)`
    to its parent, where `below` is the sum of its children's contributions. The result has `prefix`,
    `value_col` and `below`; ancestors missing from `tree` are added with `value_col` set to 0.
    """
    nodes = tree.select(*by, "prefix", value_col, (F.col(value_col) * 0).alias("below"))
    current_node = F.struct("prefix", value_col, "below")
    parent_update = F.struct(
        parent_prefix("prefix").alias("prefix"),
        F.lit(0).alias(value_col),
        propagate(F.col(value_col), F.col("below")).alias("below"),
    )
    for level in range(max_level, 1, -1):
        entries = F.when(
            segment_count("prefix") == level, F.array(current_node, parent_update)
        ).otherwise(F.array(current_node))
        nodes = (
            nodes.select(*by, F.inline(entries))
            .groupBy(*by, "prefix")
            .agg(
                coalesce_zero(F.sum(value_col)).alias(value_col),
                coalesce_zero(F.sum("below")).alias("below"),
            )
        )
    return nodes
