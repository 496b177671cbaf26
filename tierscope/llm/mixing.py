"""Weighted source mixing with exact word budgets, using only Spark expressions.

Each document is assigned a hash as its sort key within its source. Hashes are uniformly distributed, so
equal-width hash ranges partition a source of any size evenly. A running sum within each range, plus the
totals of the preceding ranges, gives each document's word offset, and the source is truncated at its budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.llm.documents import (
    get_shuffle_partitions,
    text_or_empty,
    unpack_document,
    pack_document,
)
from tierscope.llm.measures import WORD_PATTERN, word_count
from tierscope.llm.scratch import materialize

_RANGES_PER_TASK = 4
# monotonically_increasing_id() stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def _source_key() -> Column:
    """Encode `source` as a non-null string join key, so that null sources match each other."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` from `cycle`, round-robin in code point order with nulls last."""
    sorted_sources = (
        documents.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    indexed_sources = materialize(
        sorted_sources.withColumn("id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("id", _ROW_BITS).cast("int")
    row_index = F.col("id") % 2**_ROW_BITS
    row_counts = dict(indexed_sources.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    rank = (
        F.lit([offset % len(cycle) for offset in partition_offsets])[partition_id]
        + row_index
    )
    weight = F.lit([float(weight) for weight in cycle])[(rank % len(cycle)).cast("int")]
    return indexed_sources.select("source", weight.alias("weight"))


def _solve_words_per_weight(
    sources: DataFrame, total_words: float, cap: Column
) -> float:
    """Find the scale at which min(weight * scale, `cap`) sums to `total_words`, or all sources are capped."""
    scale, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= F.col("weight") * scale
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        num_capped, capped_words, uncapped_weight = sources.select(*aggregates).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return scale
        scale = max(scale, (total_words - (capped_words or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _assign_random_positions(documents: DataFrame, seed: int) -> DataFrame:
    """Pack each document with its source key (`group`), word count (`size`), hash sort key (`place`) and hash `range`."""
    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    df = pack_document(
        documents, group=_source_key(), size=word_count(text_or_empty()), place=sort_key
    )
    range_count = _RANGES_PER_TASK * get_shuffle_partitions(documents)
    return df.withColumn(
        "range", F.shiftright(F.shiftright("place", 31) * range_count, 32)
    )


def _allocate_word_budget(
    df: DataFrame, weights: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    if volume < 0 or max_epochs < 0:
        raise ValueError("The volume and the number of epochs cannot be negative")
    range_sizes = materialize(
        df.groupBy("group", "range").agg(F.sum("size").alias("size"))
    )
    source_weights = weights.groupBy(_source_key().alias("group")).agg(
        F.sum("weight").alias("weight")
    )
    source_sizes = range_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(source_weights, "group", "left").withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    cap = F.col("source_size") * float(max_epochs)
    scale = _solve_words_per_weight(
        sources, volume * (sources.select(F.sum("source_size")).first()[0] or 0), cap
    )
    sources = sources.withColumn("target", F.least(cap, F.col("weight") * scale))

    def sum_preceding_sizes(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ) - F.col("size")

    range_starts = range_sizes.select(
        "group",
        "range",
        sum_preceding_sizes(Window.partitionBy("group").orderBy("range")).alias(
            "start"
        ),
    )
    with_offsets = df.withColumn(
        "offset",
        sum_preceding_sizes(Window.partitionBy("group", "range").orderBy("place")),
    )
    budget = F.least(F.round("target").cast("bigint"), F.floor(cap))
    with_budget = with_offsets.join(
        range_starts.join(sources, "group"), ["group", "range"]
    ).withColumn("budget", budget)
    full_epochs = F.expr("budget DIV greatest(source_size, 1)")
    remainder = F.expr("budget % greatest(source_size, 1)")
    partial_epoch_words = F.least(
        "size", F.greatest(remainder - F.col("start") - F.col("offset"), F.lit(0))
    )
    return with_budget.withColumn(
        "taken", full_epochs * F.col("size") + partial_epoch_words
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    with_text: bool = True,
) -> DataFrame:
    """Add the word counts `size`, `source_size`, `target` (per source) and `taken` (per document, over all epochs).

    A budget of `volume` times the corpus word count is split across sources by `weights` (`source`, `weight`).
    Each source is capped at `max_epochs` times its size, and the excess is redistributed to the others.
    A source contributes its target rounded to a whole word, which truncates at most one of its documents.
    Null is treated as a regular source. Sources with a missing, null or negative weight contribute nothing,
    and multiple weights for one source are summed. The result depends on `seed` but not on partitioning.
    If `with_text` is false, `text` is omitted from the result, read only once and never shuffled.
    """
    df = _assign_random_positions(documents, seed)
    if not with_text:
        df = materialize(
            df.withColumn("document", F.col("document").dropFields("text"))
        )
    return unpack_document(
        _allocate_word_budget(df, weights, volume, max_epochs),
        "size",
        "source_size",
        "target",
        "taken",
    )


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, with one row for each zero-based `epoch` in which a document is used.

    `n_words` is the document's word count in that epoch. At a source's budget cutoff, `text` is truncated to match.
    """
    selected = _allocate_word_budget(
        _assign_random_positions(documents, seed), weights, volume, max_epochs
    ).filter("taken > 0")
    exploded = selected.withColumn(
        "epoch", F.explode(F.expr("sequence(0, CAST((taken - 1) DIV size AS int))"))
    )
    with_word_counts = exploded.withColumn(
        "n_words", F.least("size", F.col("taken") - F.col("epoch") * F.col("size"))
    )
    text = F.col("document")["text"]
    words_with_whitespace = F.regexp_extract_all(
        text, F.lit(rf"\G[\x20\x09-\x0D]*+{WORD_PATTERN}"), 0
    )
    truncated = F.concat_ws(
        "", F.slice(words_with_whitespace, 1, F.col("n_words").cast("int"))
    )
    return unpack_document(
        with_word_counts,
        "epoch",
        "n_words",
        text=F.when(F.col("n_words") < F.col("size"), truncated).otherwise(text),
    )
