"""Equi-joins that stay balanced when join keys are skewed.

Most jobs aggregate both sides to one row per key before joining and do not need these. Use them when
the rows cannot be pre-aggregated. Spark's built-in skew join handling does not cover these cases,
because it cannot split a join whose other side comes directly from an aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.sources.workspace import materialize

ROWS_PER_TASK_SETTING = "spark.tierscope.rowsPerTask"
BROADCAST_ROWS_SETTING = "spark.tierscope.broadcastRows"
DEFAULT_ROWS_PER_TASK = 50_000
# Keys are at most 1 KiB long, which bounds a broadcast of this many rows at about 100 MiB.
DEFAULT_BROADCAST_ROWS = 100_000
_KEY_BYTES = 1_024

# Caps both the number of salted keys and the salt buckets per key. Any other key has under 0.1% of the rows.
_MAX_SPLITS = 1_000
_SAMPLES_PER_TASK = 50


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))


def get_rows_per_task(df: DataFrame) -> int:
    """Return the target number of rows per task for a single key, from the session config of `df`."""
    return _get_int_setting(df, ROWS_PER_TASK_SETTING, DEFAULT_ROWS_PER_TASK)


def fits_broadcast(df: DataFrame, row_count: int, row_bytes: int = _KEY_BYTES) -> bool:
    """Return whether `row_count` rows of at most `row_bytes` each fit within the session's broadcast limit."""
    return (
        row_count * row_bytes
        <= _get_int_setting(df, BROADCAST_ROWS_SETTING, DEFAULT_BROADCAST_ROWS)
        * _KEY_BYTES
    )


def broadcast_if_small(df: DataFrame, row_bytes: int = _KEY_BYTES) -> DataFrame:
    """Count a materialized DataFrame and add a broadcast hint if it fits; otherwise leave it for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, df.count(), row_bytes) else df


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that exceeds the rows-per-task target to the number of salt buckets it needs.

    Counts are estimated from a sample. They only affect how work is distributed, never a job's results.
    """
    fraction = min(1.0, _SAMPLES_PER_TASK / get_rows_per_task(df))
    sampled_per_task = get_rows_per_task(df) * fraction
    counts = (
        df.select(*join_keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*join_keys).alias("hash"))
        .count()
    )
    hot_keys = (
        counts.filter(F.col("count") > sampled_per_task)
        .orderBy(F.desc("count"))
        .limit(_MAX_SPLITS)
    )
    return {
        key_hash: min(math.ceil(count / sampled_per_task), _MAX_SPLITS)
        for key_hash, count in hot_keys.collect()
    }


def salt_bucket_count(df: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return the number of salt buckets for each row's key, or `None` if `df` has no hot keys."""
    hot_keys = _find_hot_keys(df, join_keys)
    if not hot_keys:
        return None
    key_hash = F.xxhash64(*join_keys)
    bucket_counts = F.expr(
        f"map({', '.join(f'{hot_hash}L, {count}' for hot_hash, count in hot_keys.items())})"
    )
    return F.when(key_hash.isin(*hot_keys), bucket_counts[key_hash]).otherwise(1)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Join `left` to `right` (inner, left, semi or anti), salting the hot keys of `left` to spread them across tasks.

    Rows of `right` with a hot key are replicated to each of its salt buckets. The salt is derived from the
    source partition ID, so even identical rows are spread out and task retries produce the same salts.
    Detecting hot keys takes one pass over the key columns of `left`. Pass `skew_from` to scan a cheaper
    DataFrame with the same keys instead.
    """
    bucket_count = salt_bucket_count(
        left if skew_from is None else skew_from, join_keys
    )
    if how == "inner":
        # Force a sort-merge join: logs compress so well that Spark may try to broadcast millions of rows.
        left = left.hint("merge")
    if bucket_count is None:
        return left.join(right, list(join_keys), how)
    salted = left.withColumn("_slice", F.pmod(F.spark_partition_id(), bucket_count))
    replicated = right.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    return salted.join(replicated, [*join_keys, "_slice"], how).drop("_slice")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    max_rows: int | None = None,
) -> DataFrame:
    """Join `df` to a narrow lookup table that is usually, but not always, small.

    The lookup table is counted unless `max_rows` gives an upper bound. A small table is broadcast,
    which avoids shuffling `df`. Otherwise this falls back to a salted join, which first samples
    the key columns of `df`.
    """
    if max_rows is None:
        lookup_df = materialize(lookup_df)
        max_rows = lookup_df.count()
    if fits_broadcast(df, max_rows):
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)
