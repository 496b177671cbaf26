"""Estimate the payback period and break-even read volume of transitioning a prefix to a colder storage class."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.functions.numbers import coalesce_zero
from tierscope.functions.prices import (
    COLD_CLASSES,
    DEFAULT_PRICING,
    READS_PER_PRICING_UNIT,
    StorageClass,
    PricingModel,
    meets_cost_threshold,
)
from tierscope.functions.times import MONTH_DAYS, days_before
from tierscope.operators.objects import stored_objects
from tierscope.operators.real_requests import normalize_requests
from tierscope.operators.requests import reads_in_period
from tierscope.operators.rollup import Measure, count_of, roll_up, sum_of


def _cost_per_read(option: StorageClass) -> Column:
    return option.read_dollars(F.lit(1), F.col("size"))


def _transition_measures(option: StorageClass) -> dict[str, Measure]:
    """Build measures of the cost impact of transitioning to `option`, over objects with a higher storage rate."""
    is_eligible = F.col("rate") > option.storage_per_gib
    read_cost_delta = F.when(is_eligible, _cost_per_read(option) - F.col("one_read"))
    return {
        f"{option.name}_objects": count_of(is_eligible),
        f"{option.name}_storage": sum_of(
            F.when(
                is_eligible, F.col("storage") - option.billed_storage_dollars("size")
            )
        ),
        f"{option.name}_reads": sum_of(read_cost_delta * coalesce_zero("count")),
        f"{option.name}_scan": sum_of(read_cost_delta),
    }


def _transition_estimate(option: StorageClass) -> Column:
    object_count, storage_savings, read_cost_delta, scan_cost_delta = map(
        F.col, _transition_measures(option)
    )
    transition_cost = object_count / READS_PER_PRICING_UNIT * option.transitions_per_10k
    net_savings = storage_savings - read_cost_delta
    return F.struct(
        F.lit(option.name).alias("storage_class"),
        object_count.alias("moving_objects"),
        transition_cost.alias("move_dollars"),
        storage_savings.alias("storage_saving_dollars"),
        net_savings.alias("monthly_saving_dollars"),
        F.when(net_savings > 0, transition_cost / net_savings * MONTH_DAYS).alias(
            "payback_days"
        ),
        F.lit(option.min_stay_days).alias("min_stay_days"),
        F.when(
            (storage_savings > 0) & (scan_cost_delta > 0),
            storage_savings / scan_cost_delta,
        ).alias("break_even_scans"),
    )


def transition_payback(
    inventory: DataFrame,
    log: DataFrame,
    as_of: datetime,
    pricing: PricingModel = DEFAULT_PRICING,
) -> DataFrame:
    """Estimate transition fees and savings for each cold class and each large prefix in the latest inventory.

    Only objects whose current class has a higher storage rate than the target are transitioned. `current_dollars`
    is the current monthly storage cost. Savings account for minimum billable sizes, and `monthly_saving_dollars`
    also includes the change in cost of the last month's reads. `payback_days` is null if there are no savings.
    `break_even_scans` is the number of full scans of the transitioned objects per month that would cancel the savings.
    """
    recent_reads = normalize_requests(
        reads_in_period(log, days_before(as_of, MONTH_DAYS), as_of), inventory
    )
    objects = stored_objects(inventory).join(
        recent_reads.groupBy("bucket", "key").count(), ["bucket", "key"], "left"
    )
    current_costs = {
        "rate": pricing.of_class(lambda option: option.storage_per_gib),
        "storage": pricing.of_class(
            lambda option: option.billed_storage_dollars("size")
        ),
        "one_read": pricing.of_class(_cost_per_read),
    }
    target_classes = pricing.priced(COLD_CLASSES)
    prefixes = roll_up(
        objects.withColumns(current_costs),
        total_bytes=sum_of("size"),
        current_dollars=sum_of("storage"),
        **{
            name: measure
            for option in target_classes
            for name, measure in _transition_measures(option).items()
        },
    )
    estimates = F.inline(F.array(*map(_transition_estimate, target_classes)))
    return prefixes.filter(meets_cost_threshold("total_bytes")).select(
        "prefix", "prefix_level", "current_dollars", estimates
    )
