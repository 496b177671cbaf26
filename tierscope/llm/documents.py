"""Shared DataFrame helpers that let operators process documents while preserving arbitrary input columns."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.llm.scratch import materialize


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def pack_document(documents: DataFrame, **columns: Column) -> DataFrame:
    """Pack each row into a `document` struct to avoid name collisions, and select `columns` alongside it."""
    return documents.select(
        F.struct("*").alias("document"),
        *[value.alias(name) for name, value in columns.items()],
    )


def unpack_document(df: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Reverse `pack_document` and add `names` and `columns`, overwriting original columns of the same name."""
    new_columns = {name: F.col(name) for name in names} | columns
    original_names = df.schema["document"].dataType.names
    restored_columns = [
        new_columns.pop(name.lower(), F.col("document")[name]).alias(name)
        for name in original_names
    ]
    return df.select(
        *restored_columns, *[value.alias(name) for name, value in new_columns.items()]
    )


def pack_document_with_key(
    documents: DataFrame, id_column: str = "doc_id", **columns: Column
) -> DataFrame:
    """Apply `pack_document` and add a unique bigint `key` that is stable across scans.

    Uses `id_column` if its values are non-null and unique as bigints. Otherwise, generates surrogate keys
    and materializes the result in the shared directory.
    """
    packed = pack_document(
        documents, key=F.col(id_column).try_cast("bigint"), **columns
    )
    if packed.groupBy("key").count().filter("count > 1 OR key IS NULL").count() == 0:
        return packed
    return materialize(packed.withColumn("key", F.monotonically_increasing_id()))


def bounded_sample(
    df: DataFrame, max_rows: int, hash_columns: Iterable[str]
) -> DataFrame:
    """Sample up to `max_rows` rows with the lowest hash of `hash_columns`, independently of partitioning."""
    normalised_hash = F.xxhash64(*hash_columns) / 2.0**64 + 0.5
    # Pre-filter so the input to the final top-k merge stays on the order of `max_rows`, regardless of task count.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(normalised_hash <= fraction).orderBy(normalised_hash).limit(max_rows)
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled IDs and return their documents' `doc_id`, `text` and `label` (0 or 1).

    Label rows with a null ID or label are dropped. Conflicting labels for an ID resolve to 1.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("label").cast("int") > 0).cast("int").alias("label")
    ).dropna()
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents, "doc_id", "semi")
    )
    sampled_labels = bounded_sample(matched_labels, max_rows, ["doc_id"])
    return documents.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )


def with_merge_join_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a table that scales with the corpus.

    Spark would otherwise broadcast it because of its small size on disk.
    """
    return df.hint("merge")


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def total_bytes(df: DataFrame, column: str) -> int:
    return df.select(F.sum(F.octet_length(column))).first()[0] or 0


def estimate_num_partitions(df: DataFrame, total_size: int, partition_size: int) -> int:
    """Return the partition count needed to stay within `partition_size`, at least `spark.sql.shuffle.partitions`."""
    return max(get_shuffle_partitions(df), math.ceil(total_size / partition_size))
