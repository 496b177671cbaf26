"""Estimate the total bill for the last 30 days, per prefix.

The report prices what-if scenarios for current objects. This module prices actual usage for every version
in every bucket, as far as it can be inferred from periodic inventory deliveries and the access log:

* A version is billed from its last-modified time until the first delivery that no longer lists it. A version
  without a version ID ends earlier, when its key is next modified.
* Changes after the latest delivery come from the log. A write adds a standard-class version. A delete removes
  the specified version, and in an unversioned bucket a write or delete ends the existing version.
* A class transition is dated to the first delivery that reports the new class. A missing or invalid class
  is treated as unchanged, and a version that never has a valid class is billed as standard.
* Leaving a class before its minimum storage duration incurs a charge for the remaining days. A version is
  assumed to have been in its first listed class since its last-modified time.
* A request is priced using its key's storage class in the latest preceding delivery.
* Duplicate log records are removed, encoded keys are decoded, and server errors (5xx) are not billed.
  Requests without a key, such as bucket listings, are reported under the prefix `-`.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.functions.numbers import coalesce_zero, sum_or_zero
from tierscope.functions.prices import (
    DEFAULT_PRICING,
    READS_PER_PRICING_UNIT,
    STANDARD,
    PricingModel,
    bytes_to_gib,
    valid_storage_class,
)
from tierscope.functions.times import (
    DAY_SECONDS,
    MONTH_DAYS,
    timestamp_literal,
    to_calendar_date,
    days_before,
    truncate_to_day,
    seconds_between,
)
from tierscope.operators.joins import lookup_join
from tierscope.operators.objects import (
    delivery_dates,
    parse_keyed_rows,
    filter_live_rows,
)
from tierscope.operators.ordered import with_next_time
from tierscope.operators.real_requests import normalize_requests
from tierscope.operators.requests import (
    DELETE_OPERATION,
    NO_VALUE,
    WRITE_OPERATIONS,
    has_value,
    status_in,
    filter_by_time,
)
from tierscope.operators.rollup import roll_up, sum_of
from tierscope.plans.costs.transfer import billable_requests, is_outbound
from tierscope.sources.workspace import materialize

LINE_ITEMS = (
    "storage_dollars",
    "request_dollars",
    "retrieval_dollars",
    "transition_dollars",
    "early_deletion_dollars",
    "transfer_dollars",
)
# These columns identify a slot, which holds one version at a time. An unversioned key has one slot, with an empty ID.
_SLOT_COLUMNS = ["bucket", "key", "versionid"]
_VERSION_COLUMNS = [*_SLOT_COLUMNS, "lastmodified_ts"]


def _elapsed_days(start: Column, end: Column) -> Column:
    return F.greatest(seconds_between(start, end) / DAY_SECONDS, F.lit(0.0))


def _inventory_class_intervals(
    inventory: DataFrame, deliveries: Sequence[date]
) -> DataFrame:
    """Return each version's contiguous storage class intervals.

    An interval runs from `entered` to `left` (null if still open). `moved` marks those that began with a transition.
    """
    snapshots = (
        parse_keyed_rows(
            inventory.filter("isdeletemarker = 'false'").fillna(
                "", ["bucket", "versionid"]
            )
        )
        .groupBy(*_VERSION_COLUMNS, "delivery_date")
        .agg(
            coalesce_zero(F.max("size")).alias("size"),
            F.min(valid_storage_class()).alias("shown"),
        )
    )
    # Each version has one row per delivery.
    version_window = Window.partitionBy(*_VERSION_COLUMNS).orderBy("delivery_date")
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_known_class = F.last("shown", True).over(version_window)
    first_known_class = F.first("shown", True).over(unbounded_window)
    delivery_array = F.lit(list(deliveries)).cast("array<date>")
    next_delivery_index = F.array_position(
        delivery_array, F.max("delivery_date").over(unbounded_window)
    ).cast("int")
    interval_starts = (
        snapshots.withColumn(
            "storageclass",
            F.coalesce(last_known_class, first_known_class, F.lit(STANDARD.listed_as)),
        )
        .withColumns(
            {
                "came_from": F.lag("storageclass").over(version_window),
                "removed_on": F.get(delivery_array, next_delivery_index),
            }
        )
        .filter("NOT storageclass <=> came_from")
    )
    is_transition = F.col("came_from").isNotNull()
    delivery_ts = truncate_to_day("delivery_date")
    return interval_starts.select(
        *_VERSION_COLUMNS,
        "size",
        "storageclass",
        is_transition.alias("moved"),
        F.when(is_transition, delivery_ts)
        .otherwise(F.least("lastmodified_ts", delivery_ts))
        .alias("entered"),
        truncate_to_day(
            F.coalesce(F.lead("delivery_date").over(version_window), "removed_on")
        ).alias("left"),
    )


def _logged_changes(
    inventory: DataFrame, log: DataFrame, since: date | None, end: datetime
) -> DataFrame:
    """Return logged writes and deletes, keyed by the slot they affect. `size` is null for deletes."""
    is_change = (
        status_in(2)
        & has_value("key")
        & F.col("operation").isin(DELETE_OPERATION, *WRITE_OPERATIONS)
    )
    size = F.when(
        F.col("operation") != DELETE_OPERATION, F.greatest("objectsize", F.lit(0))
    ).alias("size")
    changes = normalize_requests(
        filter_by_time(log.filter(is_change), since, end),
        inventory,
        "versionid",
        "request_ts",
        size,
    )
    bucket_versioning = inventory.groupBy("bucket").agg(
        (F.count_if(F.col("versionid") != "") > 0).alias("has_versions")
    )
    # In a versioned bucket, a change without a version ID overwrites nothing, so it gets a surrogate ID.
    slot_id = (
        F.when(~F.coalesce("has_versions", has_value("versionid"), F.lit(False)), "")
        .when(has_value("versionid"), F.col("versionid"))
        .otherwise(F.col("request_ts").cast("string"))
    )
    enriched_changes = lookup_join(
        changes, bucket_versioning, ["bucket"], "left"
    ).fillna("", ["bucket"])
    versions = enriched_changes.withColumns(
        {"versionid": slot_id, "lastmodified_ts": F.col("request_ts")}
    )
    return versions.groupBy(*_VERSION_COLUMNS).agg(F.max("size").alias("size"))


def _storage_class_intervals(
    inventory: DataFrame, log: DataFrame, deliveries: Sequence[date], end: datetime
) -> DataFrame:
    """Union the inventory and log intervals, truncating each at the next change to its slot."""
    log_intervals = _logged_changes(
        inventory, log, max(deliveries, default=None), end
    ).withColumns(
        {
            "storageclass": F.lit(STANDARD.listed_as),
            "moved": F.lit(False),
            "entered": F.col("lastmodified_ts"),
        }
    )
    intervals = materialize(
        _inventory_class_intervals(inventory, deliveries).unionByName(
            log_intervals, allowMissingColumns=True
        )
    )
    changes = with_next_time(
        intervals.select(*_VERSION_COLUMNS).dropna().distinct(),
        _SLOT_COLUMNS,
        "lastmodified_ts",
        "replaced",
    )
    with_replacement = intervals.filter("size IS NOT NULL").join(
        changes.filter("replaced IS NOT NULL"), _VERSION_COLUMNS, "left"
    )
    return with_replacement.filter("replaced IS NULL OR entered < replaced").withColumn(
        "left", F.least("left", "replaced")
    )


def _storage_line_items(
    intervals: DataFrame, start: datetime, end: datetime, pricing: PricingModel
) -> DataFrame:
    interval_start = F.col("entered")
    interval_end = F.col("left")
    daily_cost = (
        pricing.of_class(lambda c: c.billed_storage_dollars("size")) / MONTH_DAYS
    )
    remaining_days = F.greatest(
        pricing.of_class(lambda c: c.min_stay_days)
        - _elapsed_days(interval_start, interval_end),
        F.lit(0.0),
    )
    transition_fee = (
        pricing.of_class(lambda c: c.transitions_per_10k) / READS_PER_PRICING_UNIT
    )

    def in_billing_period(timestamp: Column) -> Column:
        return (timestamp >= timestamp_literal(start)) & (
            timestamp < timestamp_literal(end)
        )

    return intervals.select(
        "key",
        (
            daily_cost
            * _elapsed_days(
                F.greatest(interval_start, timestamp_literal(start)),
                F.least(interval_end, timestamp_literal(end)),
            )
        ).alias("storage_dollars"),
        F.when(
            F.col("moved") & in_billing_period(interval_start), transition_fee
        ).alias("transition_dollars"),
        F.when(in_billing_period(interval_end), daily_cost * remaining_days).alias(
            "early_deletion_dollars"
        ),
    )


def _effective_delivery_date(
    deliveries: Sequence[date], start: datetime, end: datetime
) -> Column:
    """Map a request between `start` and `end` to its latest preceding delivery, falling back to the earliest one."""
    days = [
        start.date() + timedelta(days=offset)
        for offset in range((end - start).days + 1)
    ]
    delivery_by_day = [
        deliveries[max(bisect_right(deliveries, day) - 1, 0)]
        for day in days
        if deliveries
    ]
    return F.get(
        F.lit(delivery_by_day).cast("array<date>"),
        F.datediff(to_calendar_date("request_ts"), F.lit(start.date())),
    )


def _aggregate_billable_requests(
    inventory: DataFrame,
    log: DataFrame,
    deliveries: Sequence[date],
    as_of: datetime,
    pricing: PricingModel,
) -> DataFrame:
    """Aggregate the month's billable requests by bucket, key and effective delivery date."""
    billable = billable_requests(
        log,
        inventory,
        as_of,
        _effective_delivery_date(
            deliveries, days_before(as_of, MONTH_DAYS), as_of
        ).alias("delivery_date"),
        F.upper(F.coalesce("operation", F.lit(NO_VALUE))).alias("operation"),
        status_in(2).alias("succeeded"),
        is_outbound(pricing).alias("outbound"),
        "bytessent",
    )
    operation = F.col("operation")
    succeeded = F.col("succeeded")
    bytes_sent = F.col("bytessent")
    is_free = operation.rlike(r"\.DELETE\.|\.COPY\.OBJECT_GET$")
    is_write_or_list = operation.rlike(r"\.(PUT|POST|COPY)\.|\.GET\.BUCKET$")
    return billable.groupBy("bucket", "key", "delivery_date").agg(
        F.count_if(~is_free & is_write_or_list).alias("writes_and_lists"),
        F.count_if(~is_free & ~is_write_or_list).alias("other_requests"),
        sum_or_zero(
            F.when(succeeded & operation.endswith(".GET.OBJECT"), bytes_sent)
        ).alias("fetched_bytes"),
        F.count_if(succeeded & operation.endswith(".COPY.OBJECT_GET")).alias("copies"),
        F.count_if(succeeded & operation.endswith(".POST.RESTORE")).alias("restores"),
        sum_or_zero(F.when(F.col("outbound"), bytes_sent)).alias("outbound_bytes"),
    )


def _request_line_items(
    request_totals: DataFrame, inventory: DataFrame, pricing: PricingModel
) -> DataFrame:
    join_keys = ["bucket", "key", "delivery_date"]
    latest_versions = (
        filter_live_rows(inventory)
        .groupBy(*join_keys)
        .agg(
            F.max(F.struct("lastmodified_ts", "size", valid_storage_class())).alias(
                "newest"
            )
        )
    )
    requests = request_totals.join(latest_versions, join_keys, "left").select(
        "*", "newest.storageclass"
    )
    size = coalesce_zero("newest.size")
    # Archived objects incur retrieval fees on restore; reading the restored copy has no retrieval fee.
    fetched_bytes = F.col("fetched_bytes") + F.col("copies") * size
    restored_bytes = F.col("restores") * size
    retrieved_gib = bytes_to_gib(
        F.when(pricing.of_class(lambda c: c.online), fetched_bytes).otherwise(
            restored_bytes
        )
    )
    write_fees = F.col("writes_and_lists") * pricing.of_class(
        lambda c: c.writes_per_10k
    )
    read_fees = F.col("other_requests") * pricing.of_class(
        lambda c: c.requests_per_10k or pricing.standard_reads_per_10k
    )
    restore_fees = (
        F.col("restores")
        * pricing.of_class(lambda c: c.restores_per_10k)
        / READS_PER_PRICING_UNIT
    )
    return requests.select(
        "key",
        ((write_fees + read_fees) / READS_PER_PRICING_UNIT).alias("request_dollars"),
        (
            retrieved_gib * pricing.of_class(lambda c: c.retrieval_per_gib)
            + restore_fees
        ).alias("retrieval_dollars"),
        (bytes_to_gib("outbound_bytes") * pricing.outbound_per_gib).alias(
            "transfer_dollars"
        ),
    )


def monthly_bill_estimate(
    inventory: DataFrame,
    log: DataFrame,
    as_of: datetime,
    pricing: PricingModel = DEFAULT_PRICING,
) -> DataFrame:
    """Return line items and `total_dollars` for each prefix with a charge. Level 1 rows sum to the total bill."""
    start = days_before(as_of, MONTH_DAYS)
    deliveries = delivery_dates(inventory)
    storage_items = _storage_line_items(
        _storage_class_intervals(inventory, log, deliveries, as_of),
        start,
        as_of,
        pricing,
    )
    request_items = _request_line_items(
        _aggregate_billable_requests(inventory, log, deliveries, as_of, pricing),
        inventory,
        pricing,
    )
    bill = roll_up(
        storage_items.unionByName(request_items, allowMissingColumns=True),
        **{item: sum_of(item) for item in LINE_ITEMS},
    )
    return bill.withColumn("total_dollars", F.expr(" + ".join(LINE_ITEMS))).filter(
        "total_dollars > 0"
    )
