"""Benchmark contamination detection using only native Spark expressions.

Documents are fingerprinted in windows sized to the benchmark items. Each item is indexed by all its windows
of the largest size that fits, so a verbatim copy at any offset has a window at Hamming distance 0 and is
always detected. An edited copy is detected if one of its windows stays within the Hamming radius. Each match
aligns the item with a candidate passage of the same length, which is then verified by exact comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierscope.llm import simhash
from tierscope.llm.documents import (
    estimate_num_partitions,
    text_or_empty,
    total_bytes,
    unpack_document,
    pack_document_with_key,
)
from tierscope.llm.measures import bind_once
from tierscope.llm.scratch import ScratchTables, materialize
from tierscope.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
_TEXT_BYTES_PER_TASK = 2**24
_ROW_BYTES = 96


@dataclass(frozen=True)
class MatchConfig:
    """Maximum Hamming distance between fingerprints and minimum similarity for flagging a passage as a leak."""

    radius: int = 7
    threshold: float = 0.8


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}\p{M}]+"), 0)


def _hash_shingles(words: Column) -> Column:
    """Return the distinct shingle hashes of a word array."""

    def compute_hashes(tokens: Column) -> Column:
        starts = F.when(
            F.size(tokens) >= SHINGLE_WORDS,
            F.sequence(F.lit(0), F.size(tokens) - SHINGLE_WORDS),
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *[tokens[start + i] for i in range(SHINGLE_WORDS)]
            ),
        )

    return F.array_distinct(bind_once(words, compute_hashes))


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Compute an inverse document frequency `weight` for each shingle, normalised to sum to 1 per `item`."""
    shingles = items.select(
        "item", F.explode(_hash_shingles(F.col("words"))).alias("shingle")
    )
    counts = shingles.groupBy("shingle").count()
    weighted = shingles.join(counts, "shingle").withColumn(
        "rarity", F.log1p(items.count() / F.col("count"))
    )
    normalised_weight = F.col("rarity") / F.sum("rarity").over(
        Window.partitionBy("item")
    )
    return weighted.select("item", "shingle", normalised_weight.alias("weight"))


def _build_hamming_index(
    items: DataFrame, window_sizes: list[int], radius: int
) -> DataFrame:
    """Build a Hamming index over each `item`'s windows at every `offset`, using that item's window size."""
    phases = items.withColumn(
        "phase", F.explode(F.sequence(F.lit(0), F.lit(simhash.STRIDE - 1)))
    )
    shifted = phases.withColumn(
        "words", F.slice("words", F.col("phase") + 1, F.col("length"))
    )
    windows = simhash.window_fingerprints(
        shifted, ["item", "phase", "length", "window"], window_sizes
    )
    full_windows = windows.filter("size = window AND phase + start + size <= length")
    fingerprints = full_windows.selectExpr(
        "item", "length", "phase + start AS offset", "size", "fingerprint"
    )
    return simhash.build_hamming_index(fingerprints, radius)


def _find_candidates(
    texts: DataFrame, index: DataFrame, window_sizes: list[int], radius: int
) -> DataFrame:
    """Collect candidate `passages` (`item`, `start`, `length`) for each `key` from fingerprint matches."""
    # Shuffle the texts rather than the windows, which are several times larger, so windows are generated and sorted locally.
    repartitioned = texts.repartition(
        estimate_num_partitions(
            texts, total_bytes(texts, "text"), _TEXT_BYTES_PER_TASK
        ),
        "key",
    )
    windows = simhash.window_fingerprints(
        repartitioned.select("key", _words(F.col("text")).alias("words")),
        ["key"],
        window_sizes,
    )
    matches = simhash.join_within_radius(windows, index, radius)
    passages = matches.selectExpr(
        "key", "item", "greatest(start - offset, 0) AS start", "length"
    ).distinct()
    return passages.groupBy("key").agg(
        F.collect_list(F.struct("item", "start", "length")).alias("passages")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, weights: DataFrame, threshold: float
) -> DataFrame:
    """Return the `similarity` and `start` of the best passage meeting `threshold` for each `key` and `item`.

    Ties resolve to the earliest passage.
    """
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("key"), _ROW_BYTES), "key", "semi"
    )
    with_words = candidate_texts.join(candidates, "key").select(
        "key", "passages", _words(F.col("text")).alias("words")
    )
    passages = with_words.select("key", "words", F.inline("passages"))
    passage_words = passages.selectExpr(
        "key", "item", "start", "slice(words, start + 1, length) AS words"
    )
    shingles = passage_words.select(
        "key",
        "item",
        "start",
        F.explode(_hash_shingles(F.col("words"))).alias("shingle"),
    )
    # Round so the result does not depend on floating-point summation order.
    similarity = F.round(F.sum("weight"), 9).alias("similarity")
    scored = (
        shingles.join(weights, ["item", "shingle"])
        .groupBy("key", "item", "start")
        .agg(similarity)
    )
    best_start = F.min_by("start", F.struct(-F.col("similarity"), "start")).alias(
        "start"
    )
    leaks = scored.filter(F.col("similarity") >= threshold)
    return leaks.groupBy("key", "item").agg(
        F.max("similarity").alias("similarity"), best_start
    )


def _find_leaks(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the `key` and `leaks` array of each contaminated document."""
    items = pack_document_with_key(
        benchmark, "item_id", item_id=F.col("item_id"), words=_words(text_or_empty())
    )
    items = items.selectExpr("key AS item", "item_id", "words", "size(words) AS length")
    items = items.filter(F.col("length") >= SHINGLE_WORDS).withColumn(
        "window", simhash.window_size_for(F.col("length"))
    )
    with ScratchTables() as scratch:
        items = scratch.save(items)
        window_sizes = sorted(items.select(F.collect_set("window")).first()[0]) or [
            simhash.STRIDE
        ]
        index = broadcast_if_small(
            scratch.save(_build_hamming_index(items, window_sizes, config.radius)),
            _ROW_BYTES,
        )
        weights = broadcast_if_small(
            scratch.save(_compute_shingle_weights(items)), _ROW_BYTES
        )
        candidates = scratch.save(
            _find_candidates(texts, index, window_sizes, config.radius)
        )
        matches = scratch.save(
            _verify_candidates(texts, candidates, weights, config.threshold)
        )
        with_item_ids = matches.join(
            broadcast_if_small(items.select("item", "item_id")), "item"
        )
        leaks = F.sort_array(
            F.collect_list(F.struct("item_id", "similarity", "start"))
        ).alias("leaks")
        return materialize(with_item_ids.groupBy("key").agg(leaks))


def mark_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of benchmark matches (`item_id`, `similarity`, `start`).

    `benchmark` must have `item_id` and `text` columns. Words are lowercased alphanumeric runs, so matching
    ignores case, spacing and punctuation, and `start` is a zero-based word offset. Similarity is the weighted
    fraction of an item's five-word shingles found in a passage of the same length. The threshold is inclusive.
    Items that are null or shorter than five words have no shingles and never match. Duplicate items are
    reported separately.
    """
    packed = pack_document_with_key(documents, text=text_or_empty())
    with_leaks = packed.join(
        _find_leaks(packed.select("key", "text"), benchmark, config), "key", "left"
    )
    return unpack_document(
        with_leaks,
        contaminated=F.col("leaks").isNotNull(),
        leaks=F.coalesce("leaks", F.array()),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag, leaving the rest unchanged."""
    packed = pack_document_with_key(documents, text=text_or_empty())
    contaminated_keys = _find_leaks(
        packed.select("key", "text"), benchmark, config
    ).select("key")
    return unpack_document(
        packed.join(broadcast_if_small(contaminated_keys, _ROW_BYTES), "key", "anti")
    )
