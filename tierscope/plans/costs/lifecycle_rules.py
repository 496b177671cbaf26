"""Estimate the impact of proposed lifecycle rules, each of which transitions old objects under a key prefix.

Objects are never cross-joined with rules, even within a prefix. Equi-joins find the rule prefixes
that each key starts with, and objects are then compared with rules using running totals per prefix.
The work scales with objects plus rules, regardless of how many rules share a prefix.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.keys import directory, prefix_at, segment_count
from tierscope.functions.numbers import coalesce_zero
from tierscope.functions.prices import (
    COLD_CLASSES,
    STANDARD,
    bytes_to_gib,
    map_storage_class,
)
from tierscope.functions.times import (
    timestamp_literal,
    interval_days,
    whole_days_between,
)
from tierscope.operators.joins import lookup_join
from tierscope.operators.objects import objects_with_known_size
from tierscope.operators.ordered import running_totals
from tierscope.sources.workspace import materialize

# Ages and sizes are rounded down to rule thresholds, unless there are more distinct thresholds than this.
_MAX_THRESHOLDS = 50
# Valid sizes have at most 18 digits.
_SIZE_UPPER_BOUND = 10**18

# A position is a key prefix plus either an object's age and size or a rule's minimum age and size.
_POSITION_COLUMNS = ["key_prefix", "age_days", "size"]


def _floor_to_threshold(rules: DataFrame, column: str) -> Column:
    """Round `column` down to the nearest rule threshold so that equivalent objects are grouped together."""
    thresholds = [
        row[0]
        for row in rules.select(column).distinct().limit(_MAX_THRESHOLDS + 1).collect()
    ]
    if len(thresholds) > _MAX_THRESHOLDS:
        return F.col(column)
    return F.coalesce(
        *[
            F.when(F.col(column) >= threshold, threshold)
            for threshold in sorted(thresholds, reverse=True)
        ],
        column,
    )


def _age_days(as_of: datetime) -> Column:
    """Return the whole days since an object was last modified, rounding down even for future timestamps."""
    days = whole_days_between(F.col("lastmodified_ts"), timestamp_literal(as_of))
    return days - (
        F.col("lastmodified_ts") + interval_days(1) * days > timestamp_literal(as_of)
    ).cast("int")


def _matching_prefixes(
    objects: DataFrame, prefixes: DataFrame, rule_count: int
) -> DataFrame:
    """Return one row per object and `key_prefix` that its key starts with.

    A matching prefix can end mid-segment, but up to its last slash it equals one of the key's few
    directories. Only the lengths of the prefixes in those directories therefore need to be checked.
    """
    prefix_lengths = prefixes.groupBy(directory("key_prefix").alias("directory")).agg(
        F.collect_set(F.length("key_prefix")).alias("lengths")
    )
    depth = F.col("depth")
    directories = objects.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), segment_count("key") - 1))
    ).withColumn(
        "directory",
        F.when(depth == 0, "").otherwise(F.concat(prefix_at("key", depth), F.lit("/"))),
    )
    candidates = (
        lookup_join(
            directories.drop("depth"),
            prefix_lengths,
            ["directory"],
            max_rows=rule_count,
        )
        .withColumn("length", F.explode("lengths"))
        .withColumn("key_prefix", F.left("key", "length"))
        .filter(
            (F.length("key_prefix") == F.col("length"))
            & (directory("key_prefix") == F.col("directory"))
        )
        .drop("directory", "length")
    )
    return lookup_join(
        candidates, prefixes, ["key_prefix"], "left_semi", max_rows=rule_count
    )


def _explode_age_spans(positions: DataFrame, min_age: int, max_age: int) -> DataFrame:
    """Explode positions into age spans. An object shares one span with a rule if it is old enough, otherwise none.

    The larger of two numbers has a 1 at the highest `bit` where they differ. Objects therefore get
    one span per set bit and rules get one span per unset bit, as in a Fenwick tree.
    """
    num_bits = (max_age - min_age + 1).bit_length()
    age_index = F.least("age_days", F.lit(max_age)) - min_age + F.col("is_object")
    return (
        positions.withColumn(
            "bit", F.explode(F.sequence(F.lit(0), F.lit(num_bits - 1)))
        )
        .filter(F.bit_get(age_index, "bit") == F.col("is_object"))
        .withColumn(
            "higher_bits", F.call_function("shiftright", age_index, F.col("bit") + 1)
        )
    )


def _evaluate_rules(
    matches: DataFrame, rules: DataFrame, min_age: int, max_age: int
) -> DataFrame:
    """Compute `matched_objects` for each rule position and the `best` rule for each object position."""
    positions = (
        matches.selectExpr(*_POSITION_COLUMNS, "1 AS is_object")
        .groupBy(*_POSITION_COLUMNS, "is_object")
        .agg(F.count("*").alias("objects"))
        .unionByName(
            rules.groupBy(*_POSITION_COLUMNS).agg(
                F.lit(0).alias("is_object"),
                F.expr("min(struct(rate, rule_id)) AS best"),
            ),
            allowMissingColumns=True,
        )
    )
    # Sort rules before objects of the same size so that the minimum size is inclusive.
    spans = _explode_age_spans(positions, min_age, max_age).withColumn(
        "order", F.expr("size * 2 + is_object")
    )
    cumulative = running_totals(
        spans,
        ["key_prefix", "bit", "higher_bits"],
        "order",
        ["objects"],
        minima=["best"],
    )
    return cumulative.groupBy(*_POSITION_COLUMNS).agg(
        F.expr(
            "sum(IF(is_object = 0, objects_total - objects_before, NULL)) AS matched_objects"
        ),
        F.expr("min(IF(is_object = 1, best_before, NULL)) AS best"),
    )


def _aggregate_winning_rules(matches: DataFrame, evaluations: DataFrame) -> DataFrame:
    """Select each object's best rule across all its matching prefixes, then total objects and bytes per rule."""
    best_rules = evaluations.select(*_POSITION_COLUMNS, "best").filter(
        "best IS NOT NULL"
    )
    return (
        lookup_join(matches, best_rules, _POSITION_COLUMNS, max_rows=best_rules.count())
        .groupBy("key", "bytes")
        .agg(F.min("best")["rule_id"].alias("rule_id"))
        .groupBy("rule_id")
        .agg(F.count("*").alias("won_objects"), F.sum("bytes").alias("won_bytes"))
    )


def lifecycle_rule_impact(
    inventory: DataFrame, rules: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the objects each rule matches and those it would transition, with the resulting monthly savings.

    If several rules match an object, the cheapest storage class takes precedence, then the lowest rule ID.
    Rules that are disabled or do not target a cold class match nothing.
    """
    rate = map_storage_class(
        "target_class",
        lambda storage_class: storage_class.storage_per_gib,
        COLD_CLASSES,
    )
    priced_rules = rules.select(
        "rule_id",
        "key_prefix",
        F.col("min_age_days").cast("bigint").alias("age_days"),
        F.least(F.greatest("min_size", F.lit(0)), F.lit(_SIZE_UPPER_BOUND)).alias(
            "size"
        ),
        F.when(F.col("status") == "Enabled", rate).alias("rate"),
    )
    active_rules = priced_rules.filter("rate IS NOT NULL")
    rule_count, *age_range = active_rules.agg(
        F.count("*"), coalesce_zero(F.min("age_days")), coalesce_zero(F.max("age_days"))
    ).first()

    objects_with_age = objects_with_known_size(inventory).select(
        "key", "size", _age_days(as_of).alias("age_days")
    )
    objects = objects_with_age.filter(F.col("age_days") >= min(age_range)).withColumns(
        {
            "bytes": F.col("size"),
            "size": _floor_to_threshold(active_rules, "size"),
            "age_days": _floor_to_threshold(active_rules, "age_days"),
        }
    )
    matches = materialize(
        _matching_prefixes(
            objects, active_rules.select("key_prefix").distinct(), rule_count
        )
    )
    evaluations = materialize(_evaluate_rules(matches, active_rules, *age_range))
    match_counts = evaluations.select(*_POSITION_COLUMNS, "matched_objects").filter(
        "matched_objects > 0"
    )
    return (
        lookup_join(
            priced_rules, match_counts, _POSITION_COLUMNS, "left", max_rows=rule_count
        )
        .join(_aggregate_winning_rules(matches, evaluations), "rule_id", "left")
        .select(
            "rule_id",
            coalesce_zero(
                F.when(F.col("rate").isNotNull(), F.col("matched_objects"))
            ).alias("matched_objects"),
            coalesce_zero("won_objects").alias("won_objects"),
            coalesce_zero("won_bytes").alias("won_bytes"),
            coalesce_zero(
                bytes_to_gib("won_bytes") * (STANDARD.storage_per_gib - F.col("rate"))
            ).alias("saving_dollars"),
        )
    )
