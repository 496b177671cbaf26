"""Object size distributions: per-prefix quantiles and a size-weighted sample for estimating total bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.operators.objects import objects_with_known_size
from tierscope.operators.rollup import Measure, count_of, max_of, min_of, roll_up

PERCENTS = (50, 90, 99)
# A KLL sketch of this size is exact for up to this many values, with a rank error of about 0.3% beyond that.
SKETCH_SIZE = 1_024

SAMPLE_THRESHOLD_BYTES = 2**36


def approx_size_quantiles(inventory: DataFrame) -> DataFrame:
    """Return the exact minimum and maximum object size and approximate size percentiles per prefix."""
    sketch = Measure(
        F.kll_sketch_agg_bigint("size", SKETCH_SIZE),
        lambda name: F.kll_merge_agg_bigint(name, SKETCH_SIZE),
    )
    prefixes = roll_up(
        objects_with_known_size(inventory),
        object_count=count_of(),
        min_size=min_of("size"),
        max_size=max_of("size"),
        sizes=sketch,
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sizes", F.lit([percentile / 100 for percentile in PERCENTS])
    )
    return prefixes.withColumn("quantiles", quantiles).select(
        "prefix",
        "prefix_level",
        "object_count",
        "min_size",
        *[
            F.col("quantiles")[index].alias(f"p{percentile}_size")
            for index, percentile in enumerate(PERCENTS)
        ],
        "max_size",
    )


def size_weighted_object_sample(
    inventory: DataFrame, threshold_bytes: int = SAMPLE_THRESHOLD_BYTES, seed: int = 0
) -> DataFrame:
    """Sample objects with probability `size / threshold_bytes`, always including those at or above the threshold.

    Summing `weight_bytes` over any subset of the sample gives an unbiased estimate of that subset's total bytes.
    Sampling uses a hash of the key, so it does not depend on row order, partitioning or retries.
    """
    sample_hash = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(threshold_bytes))
    sampled_objects = objects_with_known_size(inventory).filter(
        sample_hash < F.col("size")
    )
    return sampled_objects.select(
        "key",
        "size",
        F.greatest("size", F.lit(threshold_bytes).cast("bigint")).alias("weight_bytes"),
    )
