"""Exact substring deduplication: uses suffix arrays to remove spans that occur more than once in a corpus.

A corpus-wide suffix array would not fit in memory, so the corpus is partitioned such that identical windows
stay together. A window's anchor (minimizer) is its substring with the lowest hash, and consecutive windows
with the same anchor form a passage. Identical windows have identical anchors, so repeats can only occur in
passages whose anchor recurs, and only among passages sharing that anchor. These candidates are deduplicated
with a copy count and repartitioned by anchor, and each task finds repeats with suffix arrays over its batches.
Skewed anchors with too many distinct passages are split recursively by longer anchors, down to single windows.

Bytes are compared exactly, except that passages with the same 64-bit anchor and digest are treated as identical.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.llm.arrays import (
    blocks,
    find_run_starts,
    sliding_minimum,
    expand_runs,
    hash_substrings,
    rebatch_by_key,
)
from tierscope.llm.documents import (
    with_merge_join_hint,
    text_or_empty,
    unpack_document,
    pack_document_with_key,
)
from tierscope.llm.measures import WORD_PATTERN
from tierscope.llm.scratch import ScratchTables, materialize
from tierscope.llm.suffix_array import repeated_spans
from tierscope.operators.joins import broadcast_if_small

MIN_BYTES = 200
MAX_PASSAGES = 128

_BLOCK_BYTES = 2**22
_BATCH_BYTES = 2**17
# Text that repeats a short pattern has the same anchor throughout, so passages are split after this many windows.
_MAX_PASSAGE_WINDOWS = 2_520

_PASSAGE_SCHEMA = "key bigint, copies bigint, start int, length int, anchor bigint, digest bigint, recurs boolean"
_SPAN_SCHEMA = "anchor bigint, digest bigint, span_start bigint, span_stop bigint"


def _split_into_passages(
    data: bytes, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each passage's start, length, anchor and digest, and whether its anchor recurs within the text."""
    hashes = hash_substrings(data, anchor_bytes)
    min_hashes = sliding_minimum(hashes, window - anchor_bytes + 1)
    boundaries = np.append(find_run_starts(min_hashes), len(min_hashes))
    window_counts = boundaries[1:] - boundaries[:-1]
    if window_counts.max() > _MAX_PASSAGE_WINDOWS:
        run_indices, chunk_indices = expand_runs(
            -(-window_counts // _MAX_PASSAGE_WINDOWS)
        )
        boundaries = np.append(
            boundaries[run_indices] + chunk_indices * _MAX_PASSAGE_WINDOWS,
            len(min_hashes),
        )
    starts = boundaries[:-1]
    stops = boundaries[1:] + window - 1
    anchors = min_hashes[boundaries[:-1]]
    digests = [
        xxhash.xxh3_64_intdigest(data[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
    recurs = (
        sorted_hashes.searchsorted(anchors, "right")
        - sorted_hashes.searchsorted(anchors)
        > 1
    )
    return starts, stops - starts, anchors, np.array(digests, np.uint64), recurs


def _extract_passages(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "data", _BLOCK_BYTES):
        passages_per_text = [
            _split_into_passages(data, window, anchor_bytes)
            for data in block["data"].to_pylist()
        ]
        starts, lengths, anchors, digests, recurs = map(
            np.concatenate, zip(*passages_per_text)
        )
        row_indices, _ = expand_runs(
            np.array([len(passages[0]) for passages in passages_per_text])
        )
        yield pa.record_batch(
            {
                "key": block["key"].take(row_indices),
                "copies": block["copies"].take(row_indices),
                "start": starts.astype(np.int32),
                "length": lengths.astype(np.int32),
                "anchor": anchors.view(np.int64),
                "digest": digests.view(np.int64),
                "recurs": recurs,
            }
        )


def _find_repeats_in_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "anchor", "data", _BATCH_BYTES):
        row_indices, starts, stops = repeated_spans(
            batch["data"].to_pylist(), batch["copies"].to_numpy(), window
        )
        passage_keys = {
            name: batch[name].to_numpy()[row_indices] for name in ("anchor", "digest")
        }
        yield pa.record_batch(
            {**passage_keys, "span_start": starts, "span_stop": stops}
        )


def _find_candidate_passages(
    texts: DataFrame, window: int, anchor_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Locate the passages whose anchor occurs more than once, without shuffling any text."""
    eligible_texts = texts.filter(F.octet_length("data") >= window).select(
        "key", "copies", "data"
    )
    passages = scratch.save(
        eligible_texts.mapInArrow(
            partial(_extract_passages, window, anchor_bytes), _PASSAGE_SCHEMA
        )
    )
    anchor_counts = passages.groupBy("anchor").agg(
        F.sum(F.col("copies") + F.col("recurs").cast("int")).alias("count")
    )
    repeated_anchors = scratch.save(anchor_counts.filter("count > 1").select("anchor"))
    candidates = scratch.save(
        passages.drop("recurs").join(
            with_merge_join_hint(repeated_anchors), "anchor", "semi"
        )
    )
    scratch.release(passages, repeated_anchors)
    return candidates


def _deduplicate_passages(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct passage, with its bytes and total number of `copies`."""
    # All three first() values come from the same row. Any row works because duplicates have identical bytes.
    location_cols = [F.first(name).alias(name) for name in ("key", "start", "length")]
    deduplicated = candidates.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), *location_cols
    )
    passage_list = F.collect_list(
        F.struct("anchor", "digest", "copies", "start", "length")
    ).alias("wanted")
    with_bytes = F.transform(
        "wanted",
        lambda passage: passage.withField(
            "data", F.substring("data", passage.start + 1, passage.length)
        ),
    )
    passages_per_text = texts.select("key", "data").join(
        with_merge_join_hint(deduplicated.groupBy("key").agg(passage_list)), "key"
    )
    return passages_per_text.select(F.inline(with_bytes)).drop("start", "length")


def _find_spans(
    texts: DataFrame,
    window: int,
    anchor_sizes: Sequence[int],
    max_passages: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the `key`, `start` and `stop` of the maximal spans covering all repeated windows in `texts`."""
    candidates = _find_candidate_passages(texts, window, anchor_sizes[0], scratch)
    deduplicated = scratch.save(
        _deduplicate_passages(candidates, texts).withColumn(
            "key", F.monotonically_increasing_id()
        )
    )
    to_search, recursive_spans = deduplicated, []
    if len(anchor_sizes) > 1:
        skewed_anchors = scratch.save(
            deduplicated.groupBy("anchor").count().filter(F.col("count") > max_passages)
        )
        if not skewed_anchors.isEmpty():
            skewed_anchors = broadcast_if_small(skewed_anchors, row_bytes=64)
            to_search = deduplicated.join(skewed_anchors, "anchor", "anti")
            to_split = deduplicated.join(skewed_anchors, "anchor", "semi")
            to_split = scratch.save(to_split)
            spans = _find_spans(
                to_split, window, anchor_sizes[1:], max_passages, scratch
            ).join(to_split, "key")
            recursive_spans.append(
                spans.selectExpr(
                    "anchor", "digest", "start AS span_start", "stop AS span_stop"
                )
            )
    partitioned = (
        to_search.drop("key").repartition("anchor").sortWithinPartitions("anchor")
    )
    passage_spans = scratch.save(
        partitioned.mapInArrow(
            partial(_find_repeats_in_passages, window), _SPAN_SCHEMA
        ),
        *recursive_spans,
    )
    scratch.release(deduplicated)
    occurrences = candidates.join(
        with_merge_join_hint(passage_spans), ["anchor", "digest"]
    )
    return _merge_spans(
        occurrences.selectExpr(
            "key", "start + span_start AS start", "start + span_stop AS stop"
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans for each `key`."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_starts = spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    with_run_ids = with_run_starts.withColumn(
        "run", F.count_if("opens").over(window_spec)
    )
    return (
        with_run_ids.groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _slices_outside_spans(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    for data, removed_spans in zip(texts.to_pylist(), spans.to_pylist()):
        boundaries = [
            0,
            *(span[field] for span in removed_spans for field in ("start", "stop")),
            len(data),
        ]
        yield [
            data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        ]


def _remove_spans_as_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        [b"".join(segments) for segments in _slices_outside_spans(texts, spans)],
        pa.binary(),
    )


def _remove_spans_as_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept_texts = (
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _slices_outside_spans(texts, spans)
    )
    return pa.array(kept_texts, pa.string())


def _with_spans(documents: DataFrame, min_bytes: int, max_passages: int) -> DataFrame:
    if min_bytes < 4:
        raise ValueError("Repeats have at least 4 bytes")
    df = pack_document_with_key(documents, data=text_or_empty().cast("binary"))
    texts = df.select("key", "data", F.lit(1).cast("bigint").alias("copies"))
    anchor_sizes = sorted({min_bytes * 8 // 25, min_bytes * 23 // 25, min_bytes})
    with ScratchTables() as scratch:
        spans = _find_spans(texts, min_bytes, anchor_sizes, max_passages, scratch)
        spans = materialize(
            spans.groupBy("key").agg(
                F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
            )
        )
    joined_df = df.join(with_merge_join_hint(spans), "key", "left").withColumn(
        "removed_spans", F.coalesce("spans", F.array())
    )
    return joined_df.withColumns(
        {
            "kept_bytes": F.arrow_udf(_remove_spans_as_bytes, "binary")(
                "data", "removed_spans"
            ),
            "kept_text": F.arrow_udf(_remove_spans_as_text, "string")(
                "data", "removed_spans"
            ),
        }
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    max_passages: int = MAX_PASSAGES,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` UTF-8 bytes that occurs more than once.

    All occurrences are removed, within or across documents and including overlapping ones. Duplicate rows of at
    least `min_bytes` are therefore emptied, while shorter texts are unchanged. Matches never cross document boundaries.
    Adds `removed_spans` (maximal byte ranges from `start` to `stop`, exclusive), `kept_bytes` and `kept_text`.
    `kept_text` also drops any partial characters left at span boundaries.

    `max_passages` limits the number of passages per anchor sent to a task. It does not affect the result.
    """
    return unpack_document(
        _with_spans(documents, min_bytes, max_passages),
        "removed_spans",
        "kept_bytes",
        "kept_text",
    )


def drop_repeats(documents: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Replace `text` with the `kept_text` from `remove_repeats`, dropping modified rows that have no words left."""
    is_unchanged = F.size("removed_spans") == 0
    kept_text = F.col("kept_text")
    df = _with_spans(documents, min_bytes, MAX_PASSAGES)
    # Use explode because a filter would be pushed below the span removal projection, evaluating the UDF twice.
    df = df.withColumn(
        "stays",
        F.explode(
            F.when(is_unchanged | kept_text.rlike(WORD_PATTERN), F.array(F.lit(True)))
        ),
    )
    return unpack_document(
        df, text=F.when(is_unchanged, F.col("document")["text"]).otherwise(kept_text)
    )
