"""Find hot keys (heavy hitters) by share of total reads, without counting every key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.operators.requests import keyed_reads

HOT_ONE_IN = 1_000
_BINS_PER_HOT_KEY = 64


def approx_hot_keys(log: DataFrame, threshold_divisor: int = HOT_ONE_IN) -> DataFrame:
    """Return every key that accounts for at least `1 / threshold_divisor` of all reads.

    The first pass counts reads in a fixed number of hash bins. Any bin containing a hot key meets the threshold,
    and at most `threshold_divisor` bins can, so the second pass counts only their keys (under 2% of all keys).
    There are no false negatives, and the counts are exact (a multistage filter; Estan and Varghese, 2002).
    """
    hash_bin = F.pmod(F.xxhash64("key"), F.lit(threshold_divisor * _BINS_PER_HOT_KEY))
    top_bins_expr = F.slice(
        F.sort_array(F.collect_list(F.struct("count", "bin")), asc=False),
        1,
        threshold_divisor,
    )
    total_reads, top_bins = (
        keyed_reads(log)
        .groupBy(hash_bin.alias("bin"))
        .count()
        .agg(F.sum("count"), top_bins_expr)
        .first()
    )
    hot_bins = [
        row["bin"]
        for row in top_bins
        if row["count"] * threshold_divisor >= total_reads
    ]
    return (
        keyed_reads(log.filter(hash_bin.isin(hot_bins)))
        .groupBy("key")
        .agg(F.count("*").alias("read_estimate"))
        .withColumn("total_reads", F.lit(total_reads).cast("bigint"))
        .filter(F.col("read_estimate") * threshold_divisor >= F.col("total_reads"))
    )
