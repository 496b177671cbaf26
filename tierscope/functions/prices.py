"""Storage class definitions, pricing and cost expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 2**30
READS_PER_PRICING_UNIT = 10_000

# Prefixes whose monthly cost in the standard class is below this threshold are excluded from the report.
MIN_REPORTED_DOLLARS = 10.0

# Private and loopback IP ranges. Traffic to these addresses does not count as egress.
PRIVATE_IP_PATTERN = (
    r"(?i)^(10\.|127\.|192\.168\.|172\.(1[6-9]|2[0-9]|3[01])\.|f[cd][0-9a-f]{2}:|::1$)"
)


def bytes_to_gib(size_bytes: Column | str) -> Column:
    """Convert bytes to GiB."""
    return (F.col(size_bytes) if isinstance(size_bytes, str) else size_bytes) / float(
        GIB
    )


@dataclass(frozen=True)
class StorageClass:
    """Pricing and billing terms for a storage class. Prices are in dollars; storage is priced per month."""

    name: str
    listed_as: str
    storage_per_gib: float
    retrieval_per_gib: float = 0.0
    requests_per_10k: float = 0.0
    restores_per_10k: float = 0.0
    transitions_per_10k: float = 0.0
    min_stay_days: int = 0
    min_billed_bytes: int = 0
    writes_per_10k: float = 0.05

    @property
    def online(self) -> bool:
        """Whether objects can be read immediately, without being restored first."""
        return self.restores_per_10k == 0

    @property
    def per_10k_reads(self) -> float:
        return self.restores_per_10k + self.requests_per_10k

    def storage_dollars(self, size_bytes: Column | str) -> Column:
        return bytes_to_gib(size_bytes) * self.storage_per_gib

    def billed_storage_dollars(self, size_bytes: Column | str) -> Column:
        """Return the monthly storage cost of one object, applying the minimum billable size."""
        return self.storage_dollars(
            F.greatest(size_bytes, F.lit(self.min_billed_bytes))
        )

    def read_dollars(self, read_count: Column, read_bytes: Column) -> Column:
        return (
            bytes_to_gib(read_bytes) * self.retrieval_per_gib
            + read_count / float(READS_PER_PRICING_UNIT) * self.per_10k_reads
        )

    def monthly_dollars(
        self, size_bytes: Column | str, read_count: Column, read_bytes: Column
    ) -> Column:
        """Return the monthly storage cost of `size_bytes` plus the cost of that month's reads."""
        return self.storage_dollars(size_bytes) + self.read_dollars(
            read_count, read_bytes
        )


# In classes with a minimum billable object size, smaller objects are billed at this size.
MIN_BILLED_BYTES = 128 * 1024

# Default prices. Transition fees and minimums apply to billing and lifecycle policies, but not to the report.
STANDARD = StorageClass("standard", "STANDARD", storage_per_gib=0.022)
STANDARD_IA = StorageClass(
    "standard_ia",
    "STANDARD_IA",
    storage_per_gib=0.0128,
    retrieval_per_gib=0.01,
    requests_per_10k=0.01,
    transitions_per_10k=0.1,
    min_stay_days=30,
    min_billed_bytes=MIN_BILLED_BYTES,
)
INSTANT_RETRIEVAL = StorageClass(
    "glacier_instant_retrieval",
    "GLACIER_IR",
    storage_per_gib=0.0041,
    retrieval_per_gib=0.03,
    requests_per_10k=0.1,
    transitions_per_10k=0.2,
    min_stay_days=90,
    min_billed_bytes=MIN_BILLED_BYTES,
)
FLEXIBLE_RETRIEVAL = StorageClass(
    "glacier_flexible_retrieval",
    "GLACIER",
    storage_per_gib=0.00376,
    retrieval_per_gib=0.01,
    requests_per_10k=0.01,
    restores_per_10k=0.5,
    transitions_per_10k=0.3,
    min_stay_days=90,
)
DEEP_ARCHIVE = StorageClass(
    "glacier_deep_archive",
    "DEEP_ARCHIVE",
    storage_per_gib=0.00128,
    retrieval_per_gib=0.02,
    requests_per_10k=0.01,
    restores_per_10k=1.0,
    transitions_per_10k=0.5,
    min_stay_days=180,
)

# Ordered from warmest to coldest. This order is also the tiebreaker for equal costs.
CLASSES = (STANDARD, STANDARD_IA, INSTANT_RETRIEVAL, FLEXIBLE_RETRIEVAL, DEEP_ARCHIVE)
COLD_CLASSES = CLASSES[1:]
ONLINE_CLASSES = tuple(
    storage_class for storage_class in CLASSES if storage_class.online
)

# These two classes also appear in inventories. They are billed but never recommended as transition targets.
INTELLIGENT_TIERING = StorageClass(
    "intelligent_tiering",
    "INTELLIGENT_TIERING",
    storage_per_gib=0.02,
    transitions_per_10k=0.1,
)
ONEZONE_IA = replace(
    STANDARD_IA, name="onezone_ia", listed_as="ONEZONE_IA", storage_per_gib=0.01
)
LISTED_CLASSES = (*CLASSES, INTELLIGENT_TIERING, ONEZONE_IA)

# Maps columns of the `class_terms` table to the `StorageClass` fields they override.
_TERM_FIELDS = {
    "per_10k_transitions": "transitions_per_10k",
    "min_billed_bytes": "min_billed_bytes",
    "min_stay_days": "min_stay_days",
    "per_10k_writes": "writes_per_10k",
    "storage_per_gib": "storage_per_gib",
    "retrieval_per_gib": "retrieval_per_gib",
    "per_10k_reads": "requests_per_10k",
}


@dataclass(frozen=True)
class PricingModel:
    """Prices and settings used to compute a bill. The first class is the standard class, and deletes are free."""

    classes: tuple[StorageClass, ...] = LISTED_CLASSES
    standard_reads_per_10k: float = 0.004
    outbound_per_gib: float = 0.09
    inside_addresses: str = PRIVATE_IP_PATTERN

    def with_terms(self, class_terms: Iterable[Mapping]) -> PricingModel:
        """Return a copy with non-null `class_terms` values as overrides. The standard row sets the egress price."""
        overrides_by_class = {
            row["storageclass"]: {k: v for k, v in row.items() if v is not None}
            for row in class_terms
        }

        def apply_overrides(storage_class: StorageClass) -> StorageClass:
            overrides = overrides_by_class.get(storage_class.listed_as, {})
            return replace(
                storage_class,
                **{
                    field: overrides[column]
                    for column, field in _TERM_FIELDS.items()
                    if column in overrides
                },
            )

        outbound_per_gib = overrides_by_class.get(STANDARD.listed_as, {}).get(
            "transfer_per_gib", self.outbound_per_gib
        )
        return replace(
            self,
            classes=tuple(map(apply_overrides, self.classes)),
            outbound_per_gib=outbound_per_gib,
        )

    def priced(self, classes: Sequence[StorageClass]) -> tuple[StorageClass, ...]:
        """Return the given classes with this model's pricing, leaving unknown classes unchanged."""
        classes_by_name = {
            storage_class.name: storage_class for storage_class in self.classes
        }
        return tuple(
            classes_by_name.get(storage_class.name, storage_class)
            for storage_class in classes
        )

    def of_class(
        self, value_fn: Callable[[StorageClass], Column | float | bool]
    ) -> Column:
        """Apply `value_fn` to each row's `storageclass`, falling back to the standard class if it is unknown."""
        return F.coalesce(
            map_storage_class("storageclass", value_fn, self.classes, listed=True),
            F.lit(value_fn(self.classes[0])),
        )


DEFAULT_PRICING = PricingModel()


def valid_storage_class() -> Column:
    """Return an inventory row's `storageclass` if it exactly matches a known class, otherwise null."""
    valid_names = [storage_class.listed_as for storage_class in LISTED_CLASSES]
    return F.when(F.col("storageclass").isin(valid_names), F.col("storageclass")).alias(
        "storageclass"
    )


def meets_cost_threshold(
    size_bytes: Column | str, min_dollars: float = MIN_REPORTED_DOLLARS
) -> Column:
    """Check whether the monthly cost of `size_bytes` in the standard class meets the reporting threshold."""
    return STANDARD.storage_dollars(size_bytes) >= min_dollars


def map_storage_class(
    class_col: Column | str,
    value_fn: Callable[[StorageClass], Column | float | str],
    classes: Sequence[StorageClass] = CLASSES,
    *,
    listed: bool = False,
) -> Column:
    """Apply `value_fn` to the storage class named in `class_col`, returning null for unknown names.

    Inventories and price lists use different class names. Set `listed` to match on inventory names.
    """
    class_col = F.col(class_col) if isinstance(class_col, str) else class_col
    cases = [
        F.when(class_col == (c.listed_as if listed else c.name), value_fn(c))
        for c in classes
    ]
    return F.coalesce(*cases)


def cheapest_storage_class(
    cost_fn: Callable[[StorageClass], Column], classes: Sequence[StorageClass] = CLASSES
) -> Column:
    """Return the cheapest class as a struct of `dollars`, `order` and `name`. Ties go to the earlier (warmer) class."""
    candidates = [
        F.struct(
            cost_fn(storage_class).alias("dollars"),
            F.lit(order).alias("order"),
            F.lit(storage_class.name).alias("name"),
        )
        for order, storage_class in enumerate(classes)
    ]
    return F.array_min(F.array(*candidates))
