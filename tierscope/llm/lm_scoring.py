"""Document scores and perplexities from a hierarchical Pitman-Yor language model trained on the corpus itself.

Tokens are sharded by the preceding word, which co-locates a context's restaurant (in the Chinese restaurant
process) with all its descendants. To limit skew, hot words are salted by the next word and hot bigrams by
position, so shard size does not grow with the corpus. Counts for nodes shared across shards (the root restaurant
and the split nodes) are aggregated by key every few Gibbs sweeps. Neither the
vocabulary nor the model is ever collected or broadcast. Words are identified by 64-bit hashes. For a
context word, half of the hash selects the shard and the other half distinguishes it from its siblings there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierscope.llm.arrays import blocks, mix64, factorize, expand_runs, hash_words
from tierscope.llm.documents import (
    estimate_num_partitions,
    text_or_empty,
    unpack_document,
    pack_document_with_key,
)
from tierscope.llm.restaurants import (
    CELL,
    Predictor,
    Prior,
    Sampler,
    Seating,
    build_cell_records,
    extract_live_nodes,
)
from tierscope.llm.scratch import ScratchTables, materialize
from tierscope.llm.shards import (
    OUTBOX_TYPE,
    MESSAGE_SCHEMA,
    Inbox,
    argsort_by_shard,
    build_outbox,
    local_messages,
    compress_records,
    build_messages,
    map_shards,
    explode_outbox,
)

_START = np.uint64(1)
_END = np.uint64(2)
_ROOT = np.uint64(3)
# How a token's restaurants are split across shards: not at all, by predicted word (dish), or also by position.
_WHOLE, _BY_DISH, _BY_POSITION = range(3)
_PIECES_PER_SHARD = 4
# A shard has several tokens per shared node, so aggregating those nodes needs fewer tasks.
_SHARDS_PER_AGGREGATOR = 4
_SAMPLED_BYTES_PER_SHARD = 2**16
_BLOCK_BYTES = 2**21
# A large corpus is shuffled in up to _MAX_WAVES sequential waves to cap disk usage.
_MAX_WAVES, _LEAST_WAVE_BYTES = 3, 2**26

_TABLES_DTYPE = np.dtype([("count", "i4")])
_NODE_DTYPE = np.dtype([("is_live", "?")])
# A token to score: its delta-encoded document key and its leaf cell index.
_VISIT_DTYPE = np.dtype([("key_step", "i8"), ("cell", "i4")])
# A shared node: its delta-encoded index and its aggregator shard (`keeper`).
_SHARED_NODE_DTYPE = np.dtype([("step", "i4"), ("keeper", "i4")])
# Aggregator messages for a shared node: static stats, counts sent at every exchange, and the totals sent back.
_NODE_STATS_DTYPE = np.dtype([("node", "u8"), ("tokens", "i4"), ("is_word", "?")])
_COUNTS_DTYPE = np.dtype([("customers", "i4"), ("tables", "i4")])
_TOTALS_DTYPE = np.dtype(
    [("tokens", "i8"), ("customers", "i8"), ("tables", "i8"), ("first", "?")]
)
# One shard's contribution to a document's token counts and scores.
_PARTIAL_SCORE_DTYPE = np.dtype(
    [
        ("key", "i8"),
        ("n_tokens", "i4"),
        ("n_known", "i4"),
        ("base_score", "f8"),
        ("score", "f4"),
    ]
)

_SEATING_SCHEMA = f"shard int, tables binary, counts {OUTBOX_TYPE}"
# Immutable shard columns: those needed for sampling, and those needed only for scoring.
_TO_SAMPLE = ("cells", "lone", "shared")
_TO_SCORE = ("all_cells", "nodes", "visits")
_INITIAL_SHARD_SCHEMA = f"{_SEATING_SCHEMA}, census {OUTBOX_TYPE}" + "".join(
    f", {name} binary" for name in _TO_SAMPLE + _TO_SCORE
)
_SCORE_SCHEMA = (
    "key bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


def _tokenize_block(block: pa.RecordBatch, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of token hashes, with each text padded by start and end markers, and the padded lengths."""
    words, counts = hash_words(block["data"].to_pylist())
    ends = np.cumsum(counts + order)
    stream = np.full(ends[-1], _START)
    is_word = np.ones(ends[-1], bool)
    is_word[(ends - counts)[:, None] - np.arange(2, order + 1)] = is_word[ends - 1] = (
        False
    )
    stream[is_word], stream[ends - 1] = words, _END
    return stream, counts + order


def _extend_context_hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix64(context * np.uint64(0x9E3779B97F4A7C15) + word)


def _hash_context_word(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return _extend_context_hash(~context, word)


@dataclass(frozen=True)
class _ShardLayout:
    """Maps tokens to shards. `hot` holds the sorted hashes of hot words and bigrams; `pieces`, their split counts."""

    shards: int
    waves: list[range]
    hot: np.ndarray
    pieces: np.ndarray

    @property
    def keepers(self) -> int:
        return math.ceil(self.shards / _SHARDS_PER_AGGREGATOR)

    def half_waves(self) -> list[range]:
        """Halve each wave for a step that shuffles twice. A single-wave corpus is small enough to leave unsplit."""
        halves = [
            half
            for wave in self.waves
            for half in (wave[: len(wave) // 2], wave[len(wave) // 2 :])
            if half
        ]
        return halves if len(self.waves) > 1 else self.waves

    def place(
        self, before: np.ndarray, word: np.ndarray, salt_fn: Callable
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's shard and split level. `salt_fn` provides position-based salts for hot bigrams."""
        slot = before.astype(np.uint32)
        split = np.full(len(word), _WHOLE, np.int8)
        hot_idx, num_splits = self._find(before)
        bigrams = _extend_context_hash(before[hot_idx], word[hot_idx])
        slot[hot_idx] = before[hot_idx] + bigrams % num_splits
        split[hot_idx] = _BY_DISH
        hot_bigram_idx, num_splits = self._find(bigrams)
        slot[hot_idx[hot_bigram_idx]] = (
            bigrams[hot_bigram_idx]
            + mix64(salt_fn(hot_idx[hot_bigram_idx])) % num_splits
        )
        split[hot_idx[hot_bigram_idx]] = _BY_POSITION
        return slot - slot // self.shards * self.shards, split

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Prefilter on the low 16 bits, which rules out most hashes more cheaply than the binary search.
        prefilter = np.zeros(2**16, bool)
        prefilter[self.hot.astype(np.uint16)] = True
        candidate_idx = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
        entry_idx = np.searchsorted(self.hot, hashes[candidate_idx]) % max(
            len(self.hot), 1
        )
        is_match = self.hot[entry_idx] == hashes[candidate_idx]
        return candidate_idx[is_match], self.pieces[entry_idx[is_match]]


def _count_unigrams_and_bigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "data", _BLOCK_BYTES):
        stream, _ = _tokenize_block(block, 2)
        positions = np.flatnonzero(stream != _END)
        hashes, counts = np.unique(
            [
                stream[positions],
                _extend_context_hash(stream[positions], stream[positions + 1]),
            ],
            return_counts=True,
        )
        yield pa.record_batch({"hash": hashes.view(np.int64), "count": counts})


def _plan_shard_layout(
    texts: DataFrame, shard_bytes: int, scratch: ScratchTables
) -> _ShardLayout:
    """Choose the shard count and sample the corpus for hot words and bigrams to split (at most a few per shard)."""
    total_bytes = texts.select(F.sum(F.octet_length("data") + 1)).first()[0] or 1
    num_shards = estimate_num_partitions(texts, total_bytes, shard_bytes)
    shards_per_wave = math.ceil(
        num_shards / min(_MAX_WAVES, math.ceil(total_bytes / _LEAST_WAVE_BYTES))
    )
    waves = [
        range(start, min(start + shards_per_wave, num_shards))
        for start in range(0, num_shards, shards_per_wave)
    ]

    sample = texts.filter(
        F.xxhash64("key") / 2.0**64 + 0.5
        <= _SAMPLED_BYTES_PER_SHARD * num_shards / total_bytes
    )
    partial_counts = sample.mapInArrow(
        _count_unigrams_and_bigrams, "hash bigint, count bigint"
    )
    counts = scratch.save(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
    )
    sampled_tokens = (counts.select(F.sum("count")).first()[0] or 0) / 2
    hot_threshold = max(sampled_tokens / (num_shards * _PIECES_PER_SHARD), 1)
    hot_keys = (
        counts.filter(F.col("count") > hot_threshold)
        .select("hash", F.ceil(2 * F.col("count") / hot_threshold))
        .collect()
    )
    hashes, num_splits = np.array(hot_keys, np.int64).reshape(-1, 2).view(np.uint64).T
    scratch.release(counts)
    return _ShardLayout(
        num_shards, waves, np.sort(hashes), num_splits[np.argsort(hashes)]
    )


def _token_dtype(order: int) -> np.dtype:
    """Return the token dtype: document key, training flag, split level, context (most recent word first) and word."""
    ngram_fields = [("context", "u4", (order - 1,)), ("word", "u8")]
    return np.dtype([("key", "i8"), ("training", "?"), ("split", "i1"), *ngram_fields])


def _partition_tokens(
    layout: _ShardLayout, wave: range, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for block in blocks(batches, "data", _BLOCK_BYTES):
        stream, lengths = _tokenize_block(block, order)
        keys, ends = block["key"].to_numpy(), np.cumsum(lengths)
        row_idx = np.repeat(np.arange(len(block), dtype=np.int32), lengths)

        def compute_salt(positions: np.ndarray) -> np.ndarray:
            return (
                keys[row_idx[positions]] + ((ends[row_idx[positions]] - positions) >> 8)
            ).view(np.uint64)

        # Each token is indexed by the position of the preceding token.
        shard, split = layout.place(stream[:-1], stream[1:], compute_salt)
        wave_positions = np.flatnonzero(
            (shard >= wave.start) & (shard < wave.stop) & (stream[1:] != _START)
        )
        tokens = np.empty(len(wave_positions), _token_dtype(order))
        token_rows = row_idx[wave_positions]
        tokens["key"], tokens["split"], tokens["word"] = (
            keys[token_rows],
            split[wave_positions],
            stream[1:][wave_positions],
        )
        tokens["training"] = block["training"].to_numpy(zero_copy_only=False)[
            token_rows
        ]
        for lag in range(order - 1):
            tokens["context"][:, lag] = stream[wave_positions - lag] >> 32
        yield build_messages(tokens, shard[wave_positions])


def _fast_divmod(values: np.ndarray, divisor: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute `np.divmod` with floor division, which uses SIMD instructions where `np.divmod` does not."""
    quotients = values // divisor
    return quotients, values - quotients * divisor


def _build_cells(
    tokens: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's (context, word) cells, each token's leaf cell, and the shared nodes' indices and stats.

    Cells are returned as four columns: depth, parent, restaurant, and the training token count of the cell's subtree.
    """
    words = tokens["word"].copy()
    training = tokens["training"].astype(float)
    split = tokens["split"].copy()
    split_by_word = np.flatnonzero(split >= _BY_DISH)
    split_by_position = np.flatnonzero(split == _BY_POSITION)
    order = tokens["context"].shape[1] + 1
    contexts = np.array([_ROOT])
    restaurant = np.zeros(len(tokens), np.int64)
    cell_words, cell = factorize(words)
    parent = cell_restaurant = np.zeros(len(cell_words), np.int64)
    levels = []
    shared_cells = []
    shared_restaurants = []
    cell_stats = []
    restaurant_stats = []
    cell_offset = restaurant_offset = 0
    for depth in range(order):
        if depth:
            context_keys, restaurant = factorize(
                tokens["context"][:, depth - 1].astype(np.int64) * len(contexts)
                + restaurant
            )
            context_word, parent_context = _fast_divmod(context_keys, len(contexts))
            contexts = _extend_context_hash(
                contexts[parent_context], context_word.view(np.uint64)
            )
            cell_keys, cell = factorize(cell * len(contexts) + restaurant)
            parent, cell_restaurant = _fast_divmod(cell_keys, len(contexts))
            cell_words, parent = cell_words[parent], parent + cell_offset - len(
                cell_words
            )
        train_counts = np.bincount(cell, training, len(cell_words))
        levels.append(
            (
                np.full(len(cell_words), depth, np.int8),
                parent,
                cell_restaurant + restaurant_offset,
                train_counts,
            )
        )

        shared = (
            np.flatnonzero(np.bincount(cell[split_by_position]))
            if depth
            else np.arange(len(cell_words))
        )
        shared_cells.append(shared + cell_offset)
        cell_stats.append(
            _build_node_stats(
                _hash_context_word(
                    contexts[cell_restaurant[shared]], cell_words[shared]
                ),
                train_counts[shared],
                depth == 0,
            )
        )
        shared = (
            np.flatnonzero(np.bincount(restaurant[split_by_word]))
            if depth
            else np.arange(1)
        )
        shared_restaurants.append(shared + restaurant_offset)
        restaurant_stats.append(_build_node_stats(contexts[shared], 0, False))
        cell_offset = cell_offset + len(cell_words)
        restaurant_offset = restaurant_offset + len(contexts)

    cells = [
        np.concatenate(column, dtype=np.int32, casting="unsafe")
        for column in zip(*levels)
    ]
    shared = np.concatenate(
        [*shared_cells, np.concatenate(shared_restaurants) + cell_offset]
    )
    return cells, cell, shared, np.concatenate(cell_stats + restaurant_stats)


def _build_node_stats(
    nodes: np.ndarray, tokens: np.ndarray | int, is_word: bool
) -> np.ndarray:
    node_stats = np.empty(len(nodes), _NODE_STATS_DTYPE)
    node_stats["node"], node_stats["tokens"], node_stats["is_word"] = (
        nodes,
        tokens,
        is_word,
    )
    return node_stats


def _seated(
    shard: int,
    cell_count: int,
    shared: np.ndarray,
    customers: np.ndarray,
    tables: np.ndarray,
) -> dict:
    """Build the `_SEATING_SCHEMA` columns: local table counts, and shared-node counts addressed to the aggregators."""
    nodes = np.cumsum(shared["step"])
    counts = np.empty(len(shared), _COUNTS_DTYPE)
    counts["customers"], counts["tables"] = customers[nodes], tables[nodes]
    return {
        "shard": pa.array([shard], pa.int32()),
        "tables": [
            compress_records(tables[:cell_count].astype(np.int32).view(_TABLES_DTYPE))
        ],
        "counts": build_outbox(counts, shared["keeper"]),
    }


def _init_shard(keepers: int, order: int, shard: int, tokens: Inbox) -> pa.Table:
    """Group a shard's tokens into cells and initialize the seating with each cell's customers at one table."""
    records = tokens.records(_token_dtype(order))
    (depth, parent, restaurant, train_counts), leaf, nodes, node_stats = _build_cells(
        records
    )
    is_live, cells, lone = extract_live_nodes(
        depth, parent, restaurant, train_counts, nodes
    )
    nodes = np.cumsum(is_live, dtype=np.int32)[nodes] - 1
    shared = np.empty(len(nodes), _SHARED_NODE_DTYPE)
    visits = np.empty(len(leaf), _VISIT_DTYPE)
    shared["step"], shared["keeper"] = np.diff(nodes, prepend=0), node_stats[
        "node"
    ] % np.uint64(keepers)
    by_document = np.argsort(records["key"], kind="stable")
    visits["key_step"], visits["cell"] = (
        np.diff(records["key"][by_document], prepend=0),
        leaf[by_document],
    )
    seating = Seating(cells, lone=lone)
    all_cells = build_cell_records(depth, parent, restaurant, train_counts > 0)
    sampling_data = {"cells": cells, "lone": lone.view(_TABLES_DTYPE), "shared": shared}
    scoring_data = {
        "all_cells": all_cells,
        "nodes": is_live.view(_NODE_DTYPE),
        "visits": visits,
    }
    static_columns = {
        name: [compress_records(values)]
        for name, values in (sampling_data | scoring_data).items()
    }
    seating_columns = _seated(
        shard, len(cells), shared, seating.customers, seating.tables
    )
    return pa.table(
        seating_columns
        | {"census": build_outbox(node_stats, shared["keeper"])}
        | static_columns
    )


def _aggregate_shared_nodes(
    waves: list[range], shard: int, census: Inbox, counts: Inbox
) -> pa.Table:
    """Sum this aggregator's node counts across shards and return the totals to each sender in its `census` order.

    Each wave's totals go in a separate column so that it can skip reading those of other waves.
    """
    node_stats = census.records(_NODE_STATS_DTYPE)
    partial_counts = counts.records(_COUNTS_DTYPE)
    nodes, node_idx = factorize(node_stats["node"].copy())
    sums = np.zeros(len(nodes), _TOTALS_DTYPE)
    for name, values in {
        "tokens": node_stats["tokens"],
        **{name: partial_counts[name] for name in _COUNTS_DTYPE.names},
    }.items():
        sums[name] = np.bincount(node_idx, values)
    totals = sums.take(node_idx)
    first_idx = np.full(len(nodes), len(node_stats))
    nonzero_idx = np.flatnonzero(node_stats["tokens"])
    np.minimum.at(first_idx, node_idx[nonzero_idx], nonzero_idx)
    totals["first"] = first_idx[node_idx] == np.arange(len(node_stats))
    word_counts = totals["tokens"][totals["first"] & node_stats["is_word"]]
    columns = {
        "shard": pa.array([shard], pa.int32()),
        "words": [len(word_counts)],
        "tokens": [word_counts.sum()],
    }
    senders = census.sender_of_each(_NODE_STATS_DTYPE)
    for wave in waves:
        wave_slice = slice(*np.searchsorted(senders, [wave.start, wave.stop]))
        columns[f"totals_{wave.start}"] = build_outbox(
            totals[wave_slice], senders[wave_slice]
        )
    return pa.table(columns)


def _sum_partial_scores(shard: int, shares: Inbox) -> pa.Table:
    records = shares.records(_PARTIAL_SCORE_DTYPE)
    keys, doc_idx = factorize(records["key"].astype(np.uint64))
    sums = {
        name: np.bincount(doc_idx, records[name])
        for name in _PARTIAL_SCORE_DTYPE.names[1:]
    }
    counts = {name: sums[name].astype(np.int64) for name in ("n_tokens", "n_known")}
    return pa.table({"key": keys.view(np.int64)} | sums | counts)


@dataclass(frozen=True)
class _MarkovChain:
    """Runs the Markov chain per shard. `words` is the vocabulary size and `tokens` is the training token count."""

    prior: Prior
    words: int
    tokens: int
    seed: int

    @property
    def base(self) -> float:
        """A word's probability under the uniform base distribution. All out-of-vocabulary words count as one word."""
        return 1 / (self.words + 1)

    def _resume(
        self, cells: Inbox, lone: Inbox, shared: Inbox, tables: Inbox, totals: Inbox
    ) -> tuple:
        """Restore a shard's state and return its seating, shared nodes, their global totals and a sampler."""
        seating = Seating(
            cells.unpacked(CELL),
            tables.unpacked(_TABLES_DTYPE)["count"],
            lone.unpacked(_TABLES_DTYPE)["count"],
        )
        nodes = shared.unpacked(_SHARED_NODE_DTYPE)
        totals_idx = np.empty(len(nodes), np.int64)
        totals_idx[argsort_by_shard(nodes["keeper"])] = np.arange(len(nodes))
        node_totals = totals.records(_TOTALS_DTYPE).take(totals_idx)
        return (
            seating,
            nodes,
            node_totals,
            Sampler(
                seating, np.cumsum(nodes["step"]), node_totals, self.prior, self.base
            ),
        )

    def burn_in(
        self, step: int, num_sweeps: int, shard: int, **state: Inbox
    ) -> pa.Table:
        seating, nodes, _, sampler = self._resume(**state)
        rng = np.random.default_rng([self.seed, shard, step + 1])
        for _ in range(num_sweeps):
            sampler.sweep(rng)
        return pa.table(_seated(shard, len(seating.parent), nodes, *sampler.finish()))

    def score(
        self,
        samples: int,
        num_aggregators: int,
        shard: int,
        all_cells: Inbox,
        nodes: Inbox,
        visits: Inbox,
        **state: Inbox,
    ) -> pa.Table:
        """Average predictions over successive Gibbs samples and emit each document's partial log-probability sum."""
        seating, _, node_totals, sampler = self._resume(**state)
        predictor = Predictor(
            all_cells.unpacked(CELL),
            nodes.unpacked(_NODE_DTYPE)["is_live"],
            self.prior,
            self.base,
        )
        rng = np.random.default_rng([self.seed, shard, 0])
        probabilities = 0.0
        for _ in range(samples):
            sampler.sweep(rng)
            probabilities = probabilities + predictor.predict(seating) / samples

        word_idx = predictor.dishes()
        # The root restaurant's cells come first in both the full and the shared node arrays.
        train_counts = node_totals["tokens"]
        cell_metrics = {
            "n_known": np.sign(train_counts).astype(np.int8)[word_idx],
            "base_score": np.log10((train_counts + 1) / (self.tokens + self.words + 1))[
                word_idx
            ],
            "score": np.log10(probabilities).astype(np.float32),
        }
        tokens = visits.unpacked(_VISIT_DTYPE)
        cell = tokens["cell"].astype(np.int64)
        doc_starts = np.append(0, np.flatnonzero(tokens["key_step"][1:] != 0) + 1)
        partial_scores = np.empty(len(doc_starts), _PARTIAL_SCORE_DTYPE)
        partial_scores["key"], partial_scores["n_tokens"] = np.cumsum(
            tokens["key_step"][doc_starts]
        ), np.diff(doc_starts, append=len(tokens))
        for name, values in cell_metrics.items():
            partial_scores[name] = np.add.reduceat(
                values.take(cell), doc_starts, dtype=_PARTIAL_SCORE_DTYPE[name]
            )
        outbox = build_outbox(
            partial_scores,
            mix64(partial_scores["key"].astype(np.uint64)) % np.uint64(num_aggregators),
        )
        return pa.table({"shard": pa.array([shard], pa.int32()), "shares": outbox})


class _ShardedModel:
    """Distributed model state: each wave's immutable shard data and current seating, plus the shared-node totals."""

    def __init__(
        self,
        texts: DataFrame,
        layout: _ShardLayout,
        prior: Prior,
        seed: int,
        scratch: ScratchTables,
    ):
        def init_wave(wave: range) -> DataFrame:
            messages = texts.mapInArrow(
                partial(_partition_tokens, layout, wave, prior.order), MESSAGE_SCHEMA
            )
            tokens = messages.withColumns(
                {"sender": F.spark_partition_id(), "name": F.lit("tokens")}
            )
            return map_shards(
                partial(_init_shard, layout.keepers, prior.order),
                _INITIAL_SHARD_SCHEMA,
                wave,
                tokens,
            )

        self._layout, self._scratch = layout, scratch
        self._opened = {wave: scratch.save(init_wave(wave)) for wave in layout.waves}
        self._seated = dict(self._opened)
        self._summed = self._exchange()
        vocab_size, train_tokens = (
            count or 0
            for count in self._summed.select(F.sum("words"), F.sum("tokens")).first()
        )
        self.chain = _MarkovChain(prior, vocab_size, train_tokens, seed)

    def _exchange(self) -> DataFrame:
        waves = self._layout.waves
        aggregators = range(self._layout.keepers)
        schema = "shard int, words bigint, tokens bigint" + "".join(
            f", totals_{wave.start} {OUTBOX_TYPE}" for wave in waves
        )
        node_stats = [explode_outbox(df, "census") for df in self._opened.values()]
        counts = [explode_outbox(df, "counts") for df in self._seated.values()]
        return self._scratch.save(
            map_shards(
                partial(_aggregate_shared_nodes, waves),
                schema,
                aggregators,
                *node_stats,
                *counts,
            )
        )

    def _resume(
        self,
        step: Callable[..., pa.Table],
        schema: str,
        shards: range,
        *extra_cols: str,
    ) -> DataFrame:
        wave = next(wave for wave in self._layout.waves if shards.start in wave)
        state = local_messages(
            self._opened[wave], *_TO_SAMPLE, *extra_cols
        ), local_messages(self._seated[wave], "tables")
        return map_shards(
            step,
            schema,
            shards,
            *state,
            explode_outbox(self._summed, f"totals_{wave.start}", "totals"),
        )

    def burn_in(self, step: int, num_sweeps: int) -> None:
        for wave, previous_seating in list(self._seated.items()):
            updated_seating = self._resume(
                partial(self.chain.burn_in, step, num_sweeps), _SEATING_SCHEMA, wave
            )
            self._seated[wave] = self._scratch.save(updated_seating)
            if previous_seating is not self._opened[wave]:
                self._scratch.release(previous_seating)
        self._scratch.release(self._summed)
        self._summed = self._exchange()

    def scores(self, samples: int) -> DataFrame:
        """Return partial scores, a few rows per document, to be summed by key."""

        def score_shards(shards: range) -> DataFrame:
            aggregators = range(math.ceil(len(shards) / _SHARDS_PER_AGGREGATOR))
            step = partial(self.chain.score, samples, len(aggregators))
            schema = f"shard int, shares {OUTBOX_TYPE}"
            partial_scores = explode_outbox(
                self._resume(step, schema, shards, *_TO_SCORE), "shares"
            )
            return map_shards(
                _sum_partial_scores, _SCORE_SCHEMA, aggregators, partial_scores
            )

        return materialize(*map(score_shards, self._layout.half_waves()))


def score_with_language_model(
    documents: DataFrame,
    learn_from: Column | None = None,
    prior: Prior = Prior(),
    *,
    burn_in: tuple[int, ...] = (2, 2),
    samples: int = 3,
    shard_bytes: int = 2**22,
    seed: int = 0,
) -> DataFrame:
    """Train a language model on the rows where `learn_from` is true (default: all), and score every row with it.

    Text is split on ASCII whitespace, only A-Z is lowercased, and an end marker is appended, so an empty
    text has one token. Adds `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`
    (log10 probability under an add-one unigram model), `score` (log10 probability under this model) and `perplexity`.

    `burn_in` gives the number of Gibbs sweeps before each exchange of counts between shards. Predictions
    are then averaged over `samples` further sweeps. A task holds about 40 times `shard_bytes` in memory.
    Training rows are not deduplicated. If there is no training data, all scores are 0.
    Results are deterministic for the same seed and number of shards.
    """
    if samples < 1:
        raise ValueError("At least one sample is needed")
    is_training = (
        F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    )
    keyed_docs = pack_document_with_key(
        documents, data=text_or_empty().cast("binary"), training=is_training
    )
    texts = keyed_docs.drop("document")
    with ScratchTables() as scratch:
        model = _ShardedModel(
            texts, _plan_shard_layout(texts, shard_bytes, scratch), prior, seed, scratch
        )
        for step, num_sweeps in enumerate(burn_in):
            model.burn_in(step, num_sweeps)
        partial_scores = model.scores(samples)

    scores = partial_scores.groupBy("key").agg(
        *[F.sum(name).alias(name) for name in _PARTIAL_SCORE_DTYPE.names[1:]]
    )
    return unpack_document(
        keyed_docs.join(scores, "key").withColumn(
            "train_tokens", F.lit(model.chain.tokens).cast("bigint")
        ),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score"),
        perplexity=F.pow(10, -F.col("score") / F.col("n_tokens")),
    )
