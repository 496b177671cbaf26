"""Find the lifecycle policy that minimizes expected cost over the next year, subject to a rule limit.

A rule assigns a prefix a *schedule*: one storage class per age band, getting colder with age. The steps are:

1. For each prefix and band, measure the last quarter's read rate for data of that age, and forecast
   the time that existing objects, and new ones arriving at the recent rate, will spend in the band.
2. Price every schedule that satisfies the minimum storage durations, including storage, expected reads and
   transition fees, and keep the cheapest per prefix. Savings are relative to keeping current storage classes.
3. In each bucket, select the non-overlapping prefixes that maximize total savings within the rule
   limit. This selection is exact.

Rules never transition objects to a warmer class, so an object already colder than its band keeps its class.
Objects below the minimum billable size are excluded from both the rules and the estimates. The forecast
assumes no deletions; `short_lived_versions` reports the folders where that assumption is too optimistic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import combinations_with_replacement, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.numbers import coalesce_zero, safe_divide, sum_or_zero
from tierscope.functions.prices import (
    CLASSES,
    DEFAULT_PRICING,
    MIN_BILLED_BYTES,
    READS_PER_PRICING_UNIT,
    StorageClass,
    PricingModel,
    bytes_to_gib,
    map_storage_class,
)
from tierscope.functions.times import (
    MONTH_DAYS,
    QUARTER_DAYS,
    timestamp_literal,
    days_before,
    whole_days_between,
)
from tierscope.operators.joins import salted_join
from tierscope.operators.objects import stored_objects
from tierscope.operators.real_requests import normalize_requests
from tierscope.operators.requests import reads_in_period
from tierscope.operators.rollup import roll_up, sum_of
from tierscope.operators.rule_budget import select_rules_within_budget
from tierscope.sources.workspace import materialize

# Lower bound of each age band, in days. The first band always uses the standard class.
BAND_STARTS = (0, 30, 60, 90, 180, 365, 730)
YEAR_DAYS = 365
MAX_RULES = 100

# Savings below this fraction of the cost are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-9
# Smooth each band's read rate toward its prefix's overall rate, using this fraction of all observations as a prior.
_PRIOR_SHARE = 0.05
_UNBOUNDED_DAYS = 10_000_000
_BAND_ENDS = (*BAND_STARTS[1:], _UNBOUNDED_DAYS)


def enumerate_schedules(classes: Sequence[StorageClass]) -> list[tuple[int, ...]]:
    """Return all schedules that satisfy minimum storage durations and never transition to a warmer class.

    Each schedule holds one index into `classes` per age band.
    """

    def meets_min_durations(schedule: tuple[int, ...]) -> bool:
        bands_by_class = groupby(
            zip(schedule, BAND_STARTS, _BAND_ENDS), key=lambda band: band[0]
        )
        return all(
            sum(end - start for _, start, end in bands)
            >= classes[class_index].min_stay_days
            for class_index, bands in bands_by_class
        )

    schedule_tails = combinations_with_replacement(
        range(len(classes)), len(BAND_STARTS) - 1
    )
    return [
        schedule
        for tail in schedule_tails
        if meets_min_durations(schedule := (0, *tail))
    ]


def _eligible_objects(inventory: DataFrame) -> DataFrame:
    """Return the objects in the latest inventory that a lifecycle rule can match."""
    # Rule prefixes have a trailing slash, so keys without a slash can never match.
    return stored_objects(inventory).filter(
        f"size >= {MIN_BILLED_BYTES} AND contains(key, '/')"
    )


def _reads_by_band(
    objects: DataFrame, inventory: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the last quarter's normalized `reads` since each object was modified, with its age band at read time."""
    recent_reads = normalize_requests(
        reads_in_period(log, days_before(as_of, QUARTER_DAYS), as_of),
        inventory,
        "request_ts",
    )
    reads_per_second = materialize(
        recent_reads.groupBy("bucket", "key", "request_ts").agg(
            F.count("*").alias("reads")
        )
    )
    object_reads = salted_join(reads_per_second, objects, ["bucket", "key"]).filter(
        "request_ts >= lastmodified_ts"
    )
    age = whole_days_between(F.col("lastmodified_ts"), F.col("request_ts"))
    band = sum((age >= start).cast("int") for start in BAND_STARTS[1:])
    return object_reads.select(
        "bucket", "key", "size", "storageclass", band.alias("band"), "reads"
    )


def _band_exposure(objects: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per object and band, with days in the band (last quarter and next year) and expected entries."""
    bands = ", ".join(
        f"({band}, {start}, {end})"
        for band, (start, end) in enumerate(zip(BAND_STARTS, _BAND_ENDS))
    )
    with_age = objects.withColumn(
        "age",
        F.greatest(
            whole_days_between(F.col("lastmodified_ts"), timestamp_literal(as_of)),
            F.lit(0),
        ),
    )
    # Extrapolate each object written in the last quarter to a constant arrival rate of similar objects next year.
    daily_arrivals = f"IF(age < {QUARTER_DAYS}, 1D / {QUARTER_DAYS}, 0)"
    days_past_start = f"greatest({YEAR_DAYS} - start, 0)"
    days_past_end = f"greatest({YEAR_DAYS} - end, 0)"
    return with_age.selectExpr(
        "*", f"inline(array({bands})) AS (band, start, end)"
    ).selectExpr(
        "bucket",
        "key",
        "size",
        "storageclass",
        "band",
        f"greatest(least(end, age) - greatest(start, age - {QUARTER_DAYS}), 0) AS past_days",
        f"greatest(least(end, age + {YEAR_DAYS}) - greatest(start, age), 0)"
        f" + {daily_arrivals} * (pow({days_past_start}, 2) - pow({days_past_end}, 2)) / 2 AS coming_days",
        "IF(age >= start AND age < end, 1, 0) AS present",
        f"IF(age < start AND start < age + {YEAR_DAYS}, 1, 0) + {daily_arrivals} * {days_past_start} AS entering",
    )


def _forecast_band_usage(
    inventory: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Forecast next year's storage, reads and band entries per bucket, prefix, band and current storage class."""
    objects = materialize(_eligible_objects(inventory))
    band_reads = _reads_by_band(objects, inventory, log, as_of)
    metric_columns = ("past_days", "coming_days", "reads")
    bands = roll_up(
        _band_exposure(objects, as_of).unionByName(
            band_reads, allowMissingColumns=True
        ),
        by=["bucket", "band", "storageclass"],
        present=sum_of("present"),
        entering=sum_of("entering"),
        **{f"object_{name}": sum_of(name) for name in metric_columns},
        **{
            f"gib_{name}": sum_of(bytes_to_gib("size") * F.col(name))
            for name in metric_columns
        },
    )

    def forecast_reads(unit: str) -> Column:
        reads = F.col(f"{unit}_reads")
        days = F.col(f"{unit}_past_days")
        prefix_reads, prefix_days = (
            F.sum(value).over(Window.partitionBy("bucket", "prefix"))
            for value in (reads, days)
        )
        smoothed_rate = safe_divide(
            reads + _PRIOR_SHARE * prefix_reads, days + _PRIOR_SHARE * prefix_days
        )
        return coalesce_zero(smoothed_rate) * F.col(f"{unit}_coming_days")

    return bands.select(
        "bucket",
        "prefix",
        "band",
        "storageclass",
        "present",
        "entering",
        (F.col("gib_coming_days") / MONTH_DAYS).alias("gib_months"),
        forecast_reads("object").alias("read_count"),
        forecast_reads("gib").alias("read_gib"),
    )


def _yearly_dollars(option: StorageClass) -> Column:
    return F.expr(
        f"gib_months * {option.storage_per_gib}D + read_gib * {option.retrieval_per_gib}D"
        f" + read_count * {option.per_10k_reads}D / {READS_PER_PRICING_UNIT}"
    )


def _band_costs(
    forecast: DataFrame, classes: Sequence[StorageClass], tariff: PricingModel
) -> DataFrame:
    """Compute each prefix's annual baseline cost (`current_dollars`) and its costs by band and class.

    `held` is the cost of keeping a band in a class; `entered` is the transition fees for objects entering the band.
    """
    current_rate = tariff.of_class(lambda option: option.storage_per_gib)
    with_baseline = forecast.withColumns(
        {"rate": current_rate, "unmoved": tariff.of_class(_yearly_dollars)}
    )
    holding_costs, entry_costs = [], []
    for option in classes:
        is_eligible = F.col("rate") > option.storage_per_gib
        fee = option.transitions_per_10k / READS_PER_PRICING_UNIT
        holding_costs.append(
            F.sum(
                F.when(
                    is_eligible, _yearly_dollars(option) + F.col("present") * fee
                ).otherwise(F.col("unmoved"))
            )
        )
        entry_costs.append(sum_or_zero(F.when(is_eligible, F.col("entering") * fee)))
    bands = with_baseline.groupBy("bucket", "prefix", "band").agg(
        F.sum("unmoved").alias("unmoved"),
        F.array(*holding_costs).alias("held"),
        F.array(*entry_costs).alias("entered"),
    )
    prefixes = bands.groupBy("bucket", "prefix").agg(
        F.sum("unmoved").alias("current_dollars"),
        F.sort_array(F.collect_list(F.struct("band", "held", "entered"))).alias(
            "bands"
        ),
    )
    return prefixes.select(
        "bucket", "prefix", "current_dollars", "bands.held", "bands.entered"
    )


def _best_schedules(
    band_costs: DataFrame, classes: Sequence[StorageClass]
) -> DataFrame:
    """Return the cheapest `schedule`, its `expected_dollars` and its `saving` for each prefix with positive savings."""
    schedules = F.expr(
        f"array({', '.join(f'array{schedule}' for schedule in enumerate_schedules(classes))})"
    )
    cost_sql = "held[0][0]" + "".join(
        f" + held[{band}][schedule[{band}]]"
        f" + IF(schedule[{band}] = schedule[{band - 1}], 0, entered[{band}][schedule[{band}]])"
        for band in range(1, len(BAND_STARTS))
    )
    return (
        band_costs.select("*", F.posexplode(schedules).alias("option", "schedule"))
        .withColumn("dollars", F.expr(cost_sql))
        .groupBy("bucket", "prefix", "current_dollars")
        .agg(
            F.min("dollars").alias("expected_dollars"),
            F.min_by("option", "dollars").alias("option"),
        )
        .withColumns(
            {
                "schedule": F.get(schedules, "option"),
                "saving": F.expr("current_dollars - expected_dollars"),
            }
        )
        .filter(F.col("saving") > _ROUNDING_TOLERANCE * F.col("current_dollars"))
    )


def lifecycle_policy_search(
    inventory: DataFrame,
    log: DataFrame,
    as_of: datetime,
    max_rules: int = MAX_RULES,
    classes: Sequence[StorageClass] = CLASSES,
    tariff: PricingModel = DEFAULT_PRICING,
) -> DataFrame:
    """Return each bucket's optimal lifecycle policy, with one row per rule transition.

    `current_dollars` and `expected_dollars` are the prefix's annual cost without and with the rule.
    Rules are numbered per bucket by descending savings. `classes` must be ordered from standard to the
    coldest allowed class; pass `ONLINE_CLASSES` for data that must be readable without a restore.
    """
    classes = tariff.priced(classes)
    candidates = _best_schedules(
        _band_costs(_forecast_band_usage(inventory, log, as_of), classes, tariff),
        classes,
    )
    rule_id = (
        F.row_number()
        .over(Window.partitionBy("bucket").orderBy(F.desc("saving"), "prefix"))
        .cast("bigint")
    )
    rules = select_rules_within_budget(candidates, max_rules).withColumn(
        "rule_id", rule_id
    )
    bands = rules.select("*", F.posexplode("schedule").alias("band", "position"))
    transitions = bands.filter("band > 0 AND position <> get(schedule, band - 1)")
    return transitions.select(
        "bucket",
        "rule_id",
        F.concat("prefix", F.lit("/")).alias("key_prefix"),
        F.row_number()
        .over(Window.partitionBy("bucket", "rule_id").orderBy("band"))
        .alias("step"),
        F.get(F.lit(list(BAND_STARTS)), "band").alias("min_age_days"),
        F.lit(MIN_BILLED_BYTES).cast("bigint").alias("min_size"),
        F.get(F.lit([option.name for option in classes]), "position").alias(
            "target_class"
        ),
        "current_dollars",
        "expected_dollars",
    )


def lifecycle_configuration(policy: DataFrame) -> DataFrame:
    """Format the policy as one lifecycle configuration row per `bucket`. The rule limit bounds the row size."""
    storage_class = map_storage_class("target_class", lambda option: option.listed_as)
    transition = F.struct(
        F.col("min_age_days").alias("Days"), storage_class.alias("StorageClass")
    )
    rules = policy.groupBy("bucket", "rule_id", "key_prefix", "min_size").agg(
        F.sort_array(F.collect_list(transition)).alias("Transitions")
    )
    rule = F.struct(
        F.format_string("tierscope-%04d", "rule_id").alias("ID"),
        F.lit("Enabled").alias("Status"),
        F.expr(
            "struct(struct(key_prefix AS Prefix, min_size - 1 AS ObjectSizeGreaterThan) AS And) AS Filter"
        ),
        "Transitions",
    )
    return rules.groupBy("bucket").agg(
        F.sort_array(F.collect_list(rule)).alias("Rules")
    )
