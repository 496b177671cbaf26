"""Exact Jaccard similarity self-join on document word shingles, using count-vector R-trees.

1. Deduplicate documents with identical shingle sets to one representative.
2. Bucket representatives by signature; every similar pair shares a bucket. Count vectors are shuffled instead of
   full sets. R-trees find the pairs that pass the overlap bound, and each connected component becomes a `family`.
3. Load each family's shingle sets once. R-trees generate candidate pairs, which are verified against the sets.

Work is split into bounded units: one bucket, or one tile of up to two pages of a family. When grouping, pairs that
are already connected are not verified or emitted, so cost is roughly linear even for a huge near-duplicate group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.llm.arrays import blocks, rebatch_by_key
from tierscope.llm.count_tree import (
    CountTree,
    build_count_vector,
    meets_jaccard_threshold,
)
from tierscope.llm.documents import (
    estimate_num_partitions,
    text_or_empty,
    unpack_document,
    pack_document_with_key,
)
from tierscope.llm.scratch import ScratchTables, materialize
from tierscope.llm.shingles import shingle_sets, compute_signatures
from tierscope.operators.graphs import connected_components
from tierscope.operators.joins import broadcast_if_small

_BLOCK_BYTES = 2**21
_PAGE_SHINGLES = 2**19
_SLIPS_PER_PAGE = 8
_TASK_SHINGLES = 2**23
# Common shingles are detected in a 1-in-N document sample and flagged in a fixed-size bitmap.
_SAMPLED_ONE_IN, _COMMON_TABLE_SIZE = 64, 2**24
_MAX_COMMON = _COMMON_TABLE_SIZE // 32
_LINK_SCHEMA = "a bigint, b bigint, similarity double"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and partitioning settings for the join. Only the first two fields affect the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    groups: int = 128
    max_bucket: int = 512
    page_documents: int = 128

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles have at least one word, and the threshold lies above 0 and up to 1"
            )

    @property
    def fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _explode_shingles(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "data", _BLOCK_BYTES):
        sets = shingle_sets(block["data"].to_pylist(), rule.shingle_words)
        yield pa.record_batch({"shingle": np.concatenate(sets).view(np.int64)})


def _profile_documents(
    rule: SimilarityConfig, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    is_rare = np.ones(_COMMON_TABLE_SIZE, bool)
    threshold = rule.fraction
    is_rare[common.value] = False
    for block in blocks(batches, "data", _BLOCK_BYTES):
        sets = shingle_sets(block["data"].to_pylist(), rule.shingle_words)
        signatures = [
            compute_signatures(
                shingles, is_rare[shingles % _COMMON_TABLE_SIZE], threshold
            ).view(np.int64)
            for shingles in sets
        ]
        yield pa.record_batch(
            {
                "key": block["key"],
                "n_shingles": [len(shingles) for shingles in sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                ],
                "point": [
                    build_count_vector(shingles, rule.groups).tobytes()
                    for shingles in sets
                ],
                "signatures": pa.array(signatures, pa.list_(pa.int64())),
            }
        )


def _add_shingle_sets(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "data", _BLOCK_BYTES):
        sets = shingle_sets(block["data"].to_pylist(), rule.shingle_words)
        set_columns = {
            "size": [len(shingles) for shingles in sets],
            "shingles": [shingles.tobytes() for shingles in sets],
        }
        yield pa.record_batch(
            {"key": block["key"], "family": block["family"], **set_columns}
        )


_CandidatePairs = Iterable[tuple[np.ndarray, np.ndarray]]
_PairVerifier = Callable[[int, int], "float | None"]


def _find_all_links(
    candidates: _CandidatePairs, verify: _PairVerifier
) -> Iterator[tuple[int, int, float]]:
    for left, right in candidates:
        for a, b in zip(left.tolist(), right.tolist()):
            if (similarity := verify(a, b)) is not None:
                yield a, b, similarity


def _find_spanning_links(
    candidates: _CandidatePairs, verify: _PairVerifier, labels: np.ndarray
) -> Iterator[tuple[int, int, float]]:
    """Yield a spanning forest of the verified links using union-find. Rows with equal `labels` start out connected."""
    _, first_idx, label_idx = np.unique(labels, return_index=True, return_inverse=True)
    parent = first_idx[label_idx]

    def find(row: int) -> int:
        while parent[row] != row:
            parent[row] = row = parent[parent[row]]
        return row

    for left, right in candidates:
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]
        is_disconnected = parent[left] != parent[right]
        for a, b in zip(
            left[is_disconnected].tolist(), right[is_disconnected].tolist()
        ):
            if find(a) != find(b) and (similarity := verify(a, b)) is not None:
                parent[find(a)] = find(b)
                yield a, b, similarity


def _links_to_record_batch(
    keys: np.ndarray, links: Iterable[tuple[int, int, float]]
) -> pa.RecordBatch:
    records = np.fromiter(links, [("a", "i8"), ("b", "i8"), ("similarity", "f8")])
    return pa.record_batch(
        {
            "a": keys[records["a"]],
            "b": keys[records["b"]],
            "similarity": records["similarity"],
        }
    )


def _link_by_bound(
    rule: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket", "point", _BLOCK_BYTES):
        count_vectors = np.frombuffer(
            b"".join(batch["point"].to_pylist()), np.int32
        ).reshape(-1, rule.groups)
        candidates = CountTree(
            count_vectors, batch["bucket"].to_numpy()
        ).candidate_pairs(rule.fraction)
        keys = batch["key"].to_numpy()
        yield _links_to_record_batch(
            keys, _find_spanning_links(candidates, lambda a, b: 1.0, keys)
        )


def _verify_jaccard_pair(
    sets: list[np.ndarray], threshold: Fraction, a: int, b: int
) -> float | None:
    overlap = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
    total_size = len(sets[a]) + len(sets[b])
    return (
        overlap / (total_size - overlap)
        if meets_jaccard_threshold(overlap, total_size, threshold)
        else None
    )


def _filter_tile_pairs(
    candidates: _CandidatePairs, side: np.ndarray
) -> _CandidatePairs:
    """Keep cross-page pairs in two-page tiles (sides -1 and 1) and all pairs in single-page tiles (side 0)."""
    for left, right in candidates:
        mask = side[left] == -side[right]
        yield left[mask], right[mask]


def _link_in_tiles(
    rule: SimilarityConfig, spanning: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile", "shingles", _BLOCK_BYTES):
        sets = [
            np.frombuffer(buffer, np.uint64) for buffer in batch["shingles"].to_pylist()
        ]
        tree = CountTree(
            np.stack([build_count_vector(shingles, rule.groups) for shingles in sets]),
            batch["tile"].to_numpy(),
        )
        candidates = _filter_tile_pairs(
            tree.candidate_pairs(rule.fraction), batch["side"].to_numpy()
        )
        verify = partial(_verify_jaccard_pair, sets, rule.fraction)
        if spanning:
            yield _links_to_record_batch(
                batch["key"].to_numpy(),
                _find_spanning_links(candidates, verify, batch["label"].to_numpy()),
            )
        else:
            yield _links_to_record_batch(
                batch["key"].to_numpy(), _find_all_links(candidates, verify)
            )


class _JaccardJoin:
    """The stages of a single self-join. `members` maps every `key` to its `n_shingles` and `representative`."""

    def __init__(
        self, texts: DataFrame, rule: SimilarityConfig, scratch: ScratchTables
    ):
        self._rule, self._scratch = rule, scratch
        schema = "key bigint, n_shingles bigint, digest binary, point binary, signatures array<bigint>"
        profiles = scratch.save(
            texts.mapInArrow(
                partial(_profile_documents, rule, self._common_shingles(texts)), schema
            )
        )
        by_digest = profiles.filter("n_shingles > 0").groupBy("digest")
        duplicates = (
            by_digest.agg(F.min("key").alias("first"), F.count("*").alias("copies"))
            .filter("copies > 1")
            .drop("copies")
        )
        duplicates = broadcast_if_small(scratch.save(duplicates), row_bytes=96)
        with_representative = profiles.join(duplicates, "digest", "left").withColumn(
            "representative", F.coalesce("first", "key")
        )
        self.members = scratch.save(
            with_representative.select("key", "n_shingles", "representative")
        )

        representatives = with_representative.filter("key = representative").select(
            "key", "point", "signatures"
        )
        families = broadcast_if_small(self._families(representatives), row_bytes=64)
        scratch.release(profiles)
        schema = "key bigint, family bigint, size bigint, shingles binary"
        self._sets = scratch.save(
            texts.join(families, "key").mapInArrow(
                partial(_add_shingle_sets, rule), schema
            )
        )

    def _common_shingles(self, texts: DataFrame) -> Broadcast:
        sample = texts.filter(F.xxhash64("key") % _SAMPLED_ONE_IN == 0)
        counts = (
            sample.mapInArrow(partial(_explode_shingles, self._rule), "shingle bigint")
            .groupBy("shingle")
            .count()
        )
        repeated = self._scratch.save(counts.filter("count > 1"))
        # At most _MAX_COMMON shingles can reach this count, which bounds the broadcast size.
        min_count = (repeated.select(F.sum("count")).first()[0] or 0) / _MAX_COMMON
        slots = repeated.filter(F.col("count") >= min_count).select(
            F.pmod("shingle", F.lit(_COMMON_TABLE_SIZE))
        )
        return texts.sparkSession.sparkContext.broadcast(slots.toArrow()[0].to_numpy())

    def _families(self, representatives: DataFrame) -> DataFrame:
        """Assign a `family` (candidate component) to every `key` that may have a match. Links never cross families."""
        entries = representatives.select("key", F.explode("signatures").alias("bucket"))
        members_hash = F.bit_xor(F.xxhash64("key")).alias("crowd")
        buckets = entries.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("key").alias("first"), members_hash
        )
        # Similar documents share many signatures, so deduplicate buckets with identical members.
        buckets = (
            buckets.filter("size > 1")
            .groupBy("size", "first", "crowd")
            .agg(F.min("bucket").alias("bucket"))
        )
        buckets = self._scratch.save(buckets.drop("crowd"))
        bucket_members = self._scratch.save(
            entries.join(broadcast_if_small(buckets, row_bytes=96), "bucket")
        )

        is_large = F.col("size") > self._rule.max_bucket
        buckets_per_key = (
            bucket_members.filter(~is_large)
            .groupBy("key")
            .agg(F.collect_list("bucket").alias("buckets"))
        )
        count_vectors = buckets_per_key.join(representatives, "key").select(
            "key", "point", F.explode("buckets").alias("bucket")
        )
        by_bucket = count_vectors.repartition("bucket").sortWithinPartitions("bucket")
        small_bucket_links = by_bucket.mapInArrow(
            partial(_link_by_bound, self._rule), _LINK_SCHEMA
        ).select("a", "b")
        # If a bucket is too large for one task, put all its members in one family to be searched page by page.
        candidate_links = small_bucket_links.union(
            bucket_members.filter(is_large).select("first", "key")
        )
        return self._components(candidate_links).selectExpr(
            "node AS key", "component AS family"
        )

    def _components(self, links: DataFrame) -> DataFrame:
        return connected_components(self._scratch.save(links.select("a", "b")))

    def _page_count(self, condition: Column) -> Column:
        num_documents = F.count_if(condition)
        num_shingles = F.sum(F.when(condition, F.col("size")).otherwise(0))
        required_pages = F.greatest(
            num_documents / self._rule.page_documents, num_shingles / _PAGE_SHINGLES
        )
        return F.least(num_documents, F.ceil(required_pages))

    def _paged(self) -> DataFrame:
        page_counts = self._scratch.save(
            self._sets.groupBy("family").agg(
                self._page_count(F.lit(True)).alias("pages")
            )
        )
        return self._sets.join(
            broadcast_if_small(page_counts, row_bytes=64), "family"
        ).withColumn("label", F.col("key"))

    def _search(self, tiled: DataFrame, spanning: bool) -> DataFrame:
        num_partitions = estimate_num_partitions(
            tiled, tiled.select(F.sum("size")).first()[0] or 0, _TASK_SHINGLES
        )
        by_tile = tiled.select("tile", "side", "key", "label", "shingles").repartition(
            num_partitions, "tile"
        )
        return by_tile.sortWithinPartitions("tile").mapInArrow(
            partial(_link_in_tiles, self._rule, spanning), _LINK_SCHEMA
        )

    def all_links(self) -> DataFrame:
        paged = self._paged().withColumn("page", F.pmod(F.xxhash64("key"), "pages"))
        return self._search(_replicate_to_tiles(paged, F.col("pages")), spanning=False)

    def components(self) -> DataFrame:
        """Return the connected `component` of every linked representative, keyed by `node`."""
        paged = self._paged()
        # Hash multi-page families into small tiles with two salts. This alone connects most near-duplicate groups.
        salted = paged.withColumn(
            "way", F.explode(F.sequence(F.lit(1), F.least("pages", F.lit(2))))
        )
        num_tiles = F.when(
            F.col("pages") > 1, F.col("pages") * _SLIPS_PER_PAGE
        ).otherwise(1)
        tile = F.xxhash64("family", "way", F.pmod(F.xxhash64("key", "way"), num_tiles))
        links = self._scratch.save(
            self._search(
                salted.withColumns({"tile": tile, "side": F.lit(0)}), spanning=True
            )
        )
        components = connected_components(links)
        if paged.filter("pages > 1").isEmpty():
            return components
        remaining_links = self._scratch.save(
            self._search(
                self._open_tiles(paged.filter("pages > 1"), components), spanning=True
            )
        )
        return (
            components
            if remaining_links.isEmpty()
            else connected_components(links.union(remaining_links))
        )

    def _open_tiles(self, sets: DataFrame, components: DataFrame) -> DataFrame:
        """Build tiles that compare the rows outside each family's current largest component with the whole family."""
        component_lookup = broadcast_if_small(
            components, row_bytes=64
        ).withColumnRenamed("node", "key")
        labelled = sets.join(component_lookup, "key", "left").withColumn(
            "label", F.coalesce("component", "key")
        )
        labelled = self._scratch.save(
            labelled.select("key", "family", "size", "shingles", "label")
        )
        largest = (
            labelled.groupBy("family", "label")
            .count()
            .groupBy("family")
            .agg(F.max_by("label", "count"))
        )
        largest = broadcast_if_small(
            self._scratch.save(largest.toDF("family", "main")), row_bytes=64
        )
        labelled = labelled.join(largest, "family")
        outside_largest = F.col("label") != F.col("main")
        agg_exprs = self._page_count(outside_largest).alias(
            "outer_pages"
        ), self._page_count(~outside_largest).alias("inner_pages")
        page_counts = self._scratch.save(
            labelled.groupBy("family").agg(*agg_exprs).filter("outer_pages > 0")
        )
        outer_pages = F.col("outer_pages")
        inner_pages = F.col("inner_pages")
        key_hash = F.xxhash64("key")
        paged = labelled.join(
            broadcast_if_small(page_counts, row_bytes=64), "family"
        ).withColumn(
            "page",
            F.when(outside_largest, F.pmod(key_hash, outer_pages)).otherwise(
                outer_pages + F.pmod(key_hash, inner_pages)
            ),
        )
        return _replicate_to_tiles(
            paged,
            F.when(outside_largest, outer_pages + inner_pages).otherwise(outer_pages),
        )


def _replicate_to_tiles(paged: DataFrame, partner_pages: Column) -> DataFrame:
    """Replicate each row to every `tile` that pairs its `page` with one of the family's first `partner_pages` pages."""
    paired = paged.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), partner_pages - 1))
    )
    tile = F.xxhash64(
        "family", F.least("page", "partner"), F.greatest("page", "partner")
    )
    return paired.withColumns(
        {"tile": tile, "side": F.signum(F.col("page") - F.col("partner")).cast("int")}
    )


def _with_duplicate_groups(documents: DataFrame, rule: SimilarityConfig) -> DataFrame:
    keyed_docs = pack_document_with_key(
        documents, data=text_or_empty().cast("binary"), id=F.col("doc_id")
    )
    with ScratchTables() as scratch:
        join = _JaccardJoin(keyed_docs.select("key", "data"), rule, scratch)
        components = broadcast_if_small(
            join.components(), row_bytes=64
        ).withColumnRenamed("node", "representative")
        members = join.members.join(components, "representative", "left")
        members = scratch.save(
            members.selectExpr(
                "key", "n_shingles", "coalesce(component, representative) AS group"
            )
        )
        agg_exprs = (
            F.min("id").alias("component_id"),
            F.min("key").alias("first"),
            F.count("*").alias("group_size"),
        )
        groups = scratch.save(
            members.join(keyed_docs, "key").groupBy("group").agg(*agg_exprs)
        )
        return keyed_docs.join(
            broadcast_if_small(
                materialize(members.join(groups, "group")), row_bytes=128
            ),
            "key",
        )


def near_duplicate_groups(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the minimum `doc_id` in the row's connected component) and `group_size`.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than a shingle counts as
    one shingle, and a text with no words matches nothing. The threshold is inclusive, so duplicate rows
    are linked. Shingles are identified by 64-bit hashes.
    """
    return unpack_document(
        _with_duplicate_groups(documents, rule),
        "n_shingles",
        "component_id",
        "group_size",
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `near_duplicate_groups` group: the lowest `doc_id`, or the first row if IDs are unreliable."""
    return unpack_document(
        _with_duplicate_groups(documents, rule).filter("key = first")
    )


def find_similar_pairs(
    documents: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-representative mapping.

    The first DataFrame has one row per linked pair of representatives: `left_id`, `right_id` and `similarity`.
    The second maps each `doc_id` to its `n_shingles` and the `representative_id` shared by identical sets.
    """
    keyed_docs = pack_document_with_key(
        documents, data=text_or_empty().cast("binary"), id=F.col("doc_id")
    )
    with ScratchTables() as scratch:
        join = _JaccardJoin(keyed_docs.select("key", "data"), rule, scratch)
        links, members = materialize(join.all_links()), materialize(join.members)

    def with_doc_id(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
        return df.join(
            keyed_docs.select(F.col("key").alias(key_col), F.col("id").alias(id_col)),
            key_col,
        )

    links = links.selectExpr("least(a, b) AS a", "greatest(a, b) AS b", "similarity")
    links = with_doc_id(with_doc_id(links, "a", "left_id"), "b", "right_id")
    members = with_doc_id(
        with_doc_id(members, "key", "doc_id"), "representative", "representative_id"
    )
    return (
        links["left_id", "right_id", "similarity"],
        members["doc_id", "n_shingles", "representative_id"],
    )
