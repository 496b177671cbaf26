"""Find the lowest-cost set of non-overlapping rules, each assigning one prefix to one storage class."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import top_prefix
from tierscope.functions.prices import STANDARD, cheapest_storage_class
from tierscope.operators.joins import lookup_join
from tierscope.operators.rollup import aggregate_bottom_up, with_ancestors
from tierscope.operators.usage import recent_prefix_usage
from tierscope.plans.costs.class_choice import month_cost
from tierscope.sources.workspace import materialize

# Assumed monthly maintenance cost per rule.
RULE_DOLLARS = 1.0


class TieringPlan(NamedTuple):
    """The selected rules, and each top-level prefix's cost before and after applying them."""

    rules: DataFrame
    totals: DataFrame


def best_disjoint_prefixes(candidates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the non-overlapping prefixes that maximize total `gain` within each `by` group.

    Working bottom-up, a prefix's optimal value is the greater of its own gain and its children's optimal total.
    The result is the topmost prefixes whose own gain is at least their children's total.
    """
    subtree_gains = aggregate_bottom_up(
        candidates.filter("gain > 0"), "gain", F.greatest, by=by
    )
    eligible = materialize(
        subtree_gains.filter("gain > 0 AND gain >= below").select(*by, "prefix", "gain")
    )
    ancestors = with_ancestors(
        eligible.select(*by, F.col("prefix").alias("leaf"))
    ).filter("prefix <> leaf")
    nested = lookup_join(
        ancestors,
        eligible.select(*by, "prefix"),
        [*by, "prefix"],
        "left_semi",
        max_rows=eligible.count(),
    )
    return eligible.join(
        nested.select(*by, F.col("leaf").alias("prefix")), [*by, "prefix"], "left_anti"
    )


def tiering_rule_plan(
    inventory: DataFrame,
    log: DataFrame,
    as_of: datetime,
    rule_dollars: float = RULE_DOLLARS,
) -> TieringPlan:
    """Return the rules that minimize monthly cost, with baseline and planned costs per top-level prefix."""
    usage = recent_prefix_usage(inventory, log, as_of).withColumns(
        {
            "standard_dollars": STANDARD.storage_dollars("total_bytes"),
            "best": cheapest_storage_class(month_cost("total_bytes")),
        }
    )
    # Savings must exceed the per-rule cost, so the candidate set stays small regardless of the prefix count.
    prefixes = materialize(
        usage.select(
            "prefix",
            "prefix_level",
            "standard_dollars",
            F.col("best.name").alias("storage_class"),
            (F.col("standard_dollars") - F.col("best.dollars") - rule_dollars).alias(
                "gain"
            ),
        ).filter("gain > 0 OR prefix_level = 1")
    )
    selected_prefixes = best_disjoint_prefixes(prefixes).select("prefix")
    rules = materialize(
        prefixes.join(selected_prefixes, "prefix").select(
            "prefix",
            "prefix_level",
            "storage_class",
            F.col("gain").alias("saving_dollars"),
        )
    )
    savings = rules.groupBy(top_prefix("prefix").alias("prefix")).agg(
        F.sum("saving_dollars").alias("saving")
    )
    totals = (
        prefixes.filter("prefix_level = 1")
        .join(savings, "prefix", "left")
        .selectExpr(
            "prefix",
            "standard_dollars",
            "standard_dollars - coalesce(saving, 0) AS planned_dollars",
        )
    )
    return TieringPlan(rules, totals)
