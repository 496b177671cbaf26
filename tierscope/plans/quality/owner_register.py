"""Audit the manually maintained prefix owner register. Cost allocation silently ignores unmatched entries."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import MAX_LEVEL, segment_count
from tierscope.operators.joins import lookup_join
from tierscope.operators.objects import is_live
from tierscope.operators.rollup import count_of, roll_up
from tierscope.sources.workspace import materialize


def _normalize_prefix(prefix_col: str) -> Column:
    """Lowercase ASCII letters and strip trailing slashes to tolerate common data entry errors."""
    return F.rtrim(
        F.translate(prefix_col, string.ascii_uppercase, string.ascii_lowercase),
        F.lit("/"),
    )


def owner_register_audit(inventory: DataFrame, register: DataFrame) -> DataFrame:
    """Assign each register entry a `verdict` and suggest a matching inventory prefix for misspelt entries.

    The first matching verdict applies: `incomplete` (null prefix or team), `superseded` (by a later
    entry), `in_force`, `misspelt`, `too_deep` (exceeds the cost allocation depth), then `no_match`.
    """
    live_rows = inventory.filter(is_live() & F.col("key").isNotNull())
    prefixes = materialize(
        roll_up(live_rows, live_rows=count_of()).select("prefix", "live_rows")
    )
    suggestions = prefixes.groupBy(_normalize_prefix("prefix").alias("loose")).agg(
        F.min("prefix").alias("meant_prefix")
    )
    prefix_matches = (
        register.filter("prefix IS NOT NULL AND team IS NOT NULL")
        .groupBy("prefix")
        .agg(F.max(F.struct("assigned_on", "entry_id"))["entry_id"].alias("last_entry"))
        .join(prefixes, "prefix", "left")
        .withColumn("loose", _normalize_prefix("prefix"))
        .join(suggestions, "loose", "left")
    )
    verdict = (
        F.when(F.expr("prefix IS NULL OR team IS NULL"), "incomplete")
        .when(F.col("entry_id") != F.col("last_entry"), "superseded")
        .when(F.col("live_rows").isNotNull(), "in_force")
        .when(F.col("meant_prefix").isNotNull(), "misspelt")
        .when(segment_count("prefix") > MAX_LEVEL, "too_deep")
        .otherwise("no_match")
    )
    classified = lookup_join(
        register, prefix_matches.drop("loose"), ["prefix"], "left"
    ).withColumn("verdict", verdict)
    return classified.selectExpr(
        "entry_id",
        "prefix",
        "team",
        "verdict",
        "IF(verdict = 'misspelt', meant_prefix, NULL) AS meant_prefix",
    )
