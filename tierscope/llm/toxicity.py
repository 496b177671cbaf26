"""A toxicity classifier: logistic regression on hashed n-grams and skip-grams, trained with FTRL-Proximal.

FTRL-Proximal (McMahan et al., 2013) uses per-feature learning rates and keeps a weight at exactly 0
until its accumulated gradients exceed the L1 penalty. The resulting sparse weights are broadcast, so
scoring is a single scan with no shuffle. Training streams a bounded sample one partition at a time.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.llm.arrays import (
    blocks,
    build_translation_table,
    mix64,
    find_run_starts,
    sigmoid,
    expand_runs,
    hash_words,
)
from tierscope.llm.documents import (
    bounded_sample,
    sample_labelled_texts,
    text_or_empty,
    total_bytes,
    unpack_document,
    pack_document,
)
from tierscope.llm.scratch import ScratchTables

# Word offsets for each feature type: unigrams, bigrams, and skip-grams that skip one or two words.
_NGRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
_PUNCTUATION_FOLDING = build_translation_table(string.whitespace + string.punctuation)
_BLOCK_BYTES = 2**19
_TEXT_BYTES_PER_PARTITION = 2**21


@dataclass(frozen=True)
class HashingVectorizer:
    """Converts text to a sparse vector by feature hashing. Each feature type has its own `2**bits` hash slots.

    A feature's value is the square root of its count per `unit_words` words, capped at 1, so a single insult weighs
    less in a long text. Shorter texts are treated as `unit_words` long. Word pairs are scaled by `pair_scale`.
    """

    bits: int = 21
    unit_words: int = 100
    pair_scale: float = 0.8

    @property
    def slots(self) -> int:
        return len(_NGRAM_OFFSETS) << self.bits

    def of(
        self, texts: Sequence[bytes], slot_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return each feature's text index, slot and value, ordered by text and optionally filtered by `slot_mask`."""
        word_hashes, word_counts = hash_words(texts, _PUNCTUATION_FOLDING)
        text_idx, position = expand_runs(word_counts)
        words_after = word_counts[text_idx] - position - 1
        flat_indices = []
        for type_idx, offsets in enumerate(_NGRAM_OFFSETS):
            hashes = word_hashes
            for offset in offsets[1:]:
                hashes = mix64(hashes * np.uint64(3) + np.roll(word_hashes, -offset))
            slots = (hashes >> (64 - self.bits)).astype(np.int64) + (
                type_idx << self.bits
            )
            valid = (
                words_after >= offsets[-1]
                if slot_mask is None
                else (words_after >= offsets[-1]) & slot_mask[slots]
            )
            flat_indices.append(text_idx[valid] * self.slots + slots[valid])
        flat_indices = np.sort(np.concatenate(flat_indices))
        starts = find_run_starts(flat_indices)
        text_idx, slot = np.divmod(flat_indices[starts], self.slots)
        term_freq = (
            np.diff(starts, append=len(flat_indices))
            / np.maximum(word_counts / self.unit_words, 1)[text_idx]
        )
        return (
            text_idx,
            slot,
            np.sqrt(np.minimum(term_freq, 1))
            * np.where(slot >> self.bits, self.pair_scale, 1),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: a `bias` and the nonzero `weights` at `slots`, bounded in size by `features.slots`."""

    features: HashingVectorizer
    bias: float
    slots: np.ndarray
    weights: np.ndarray


class FtrlProximal:
    """Online logistic regression on `slots` features, each with learning rate `alpha` / (`beta` + gradient norm)."""

    def __init__(
        self,
        slots: int,
        alpha: float = 3.0,
        beta: float = 0.1,
        l1: float = 1.0,
        l2: float = 0.001,
    ):
        self._alpha = alpha
        self._beta = beta
        self._l1 = l1
        self._l2 = l2
        # Per-slot accumulators: the sum of adjusted gradients and the sum of squared gradients.
        self._state = np.zeros((slots, 2), np.float32)
        self._bias_squares = 0.0
        self.bias = 0.0

    def _weights(self, grad_sums: np.ndarray, sq_grad_sums: np.ndarray) -> np.ndarray:
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self._l1, 0)
        return -thresholded / (
            (self._beta + np.sqrt(sq_grad_sums)) / self._alpha + self._l2
        )

    def learn(self, slots: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one training example. `slots` must be distinct."""
        grad_sums, sq_grad_sums = self._state.take(slots, axis=0).T
        weights = self._weights(grad_sums, sq_grad_sums)
        error = float(sigmoid(self.bias + weights @ values)) - label
        gradient = error * values
        new_sq_grad_sums = sq_grad_sums + gradient**2
        grad_sums = (
            grad_sums
            + gradient
            - (np.sqrt(new_sq_grad_sums) - np.sqrt(sq_grad_sums))
            / self._alpha
            * weights
        )
        self._state[slots, 0], self._state[slots, 1] = grad_sums, new_sq_grad_sums
        # The bias is not regularized, so its update reduces to a gradient step with its own learning rate.
        self._bias_squares += error**2
        self.bias -= self._alpha * error / (self._beta + math.sqrt(self._bias_squares))

    def sparse_weights(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots with nonzero weights, in ascending order, and their weights."""
        slots = np.flatnonzero(np.abs(self._state[:, 0]) > self._l1)
        return slots, self._weights(*self._state[slots].T)


def _vectorize(
    features: HashingVectorizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "data", _BLOCK_BYTES):
        text_idx, slot, value = features.of(block["data"].to_pylist())
        boundaries = np.searchsorted(text_idx, np.arange(1, len(block)))
        slots, values = np.split(slot.astype(np.int32), boundaries), np.split(
            value.astype(np.float32), boundaries
        )
        vectors = {
            "slots": [arr.tobytes() for arr in slots],
            "values": [arr.tobytes() for arr in values],
        }
        yield pa.record_batch(
            {"turn": block["turn"], "label": block["label"], **vectors}
        )


def _compute_idf(examples: Iterable[np.ndarray], slot_count: int) -> np.ndarray:
    """Compute each slot's inverse document frequency, scaled to [0, 1], to down-weight common words."""
    doc_freq = np.ones(slot_count, np.float32)
    num_docs = 2
    for slots in examples:
        doc_freq[slots] += 1
        num_docs += 1
    return 1 - np.log(doc_freq) / np.float32(math.log(num_docs))


def train_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    epochs: int = 3,
    features: HashingVectorizer = HashingVectorizer(),
    **rates: float,
) -> ToxicityModel:
    """Train on the full texts of up to `max_rows` of `labels` (`doc_id`, `label`). See `FtrlProximal` for `rates`.

    Sampling and training order are hash-based, so the model does not depend on partitioning.
    With no training examples, every text scores 0.5.
    """
    learner = FtrlProximal(features.slots, **rates)
    with ScratchTables() as scratch:
        examples = sample_labelled_texts(documents, labels, max_rows).withColumn(
            "turn", F.xxhash64("doc_id", "text")
        )
        examples = scratch.save(
            examples.dropDuplicates(["turn"]).selectExpr(
                "turn", "label", "binary(text) AS data"
            )
        )
        # Reapply the limit, since duplicate IDs can produce more texts than labels.
        examples = examples.join(
            F.broadcast(bounded_sample(examples.select("turn"), max_rows, ["turn"])),
            "turn",
        )
        num_partitions = max(
            1, math.ceil(total_bytes(examples, "data") / _TEXT_BYTES_PER_PARTITION)
        )
        schema = "turn bigint, label int, slots binary, values binary"
        # Vectorize before the shuffle so that every pass reuses the vectors from the shuffle output.
        vectors = examples.mapInArrow(
            partial(_vectorize, features), schema
        ).repartitionByRange(num_partitions, "turn")
        vectors = vectors.sortWithinPartitions("turn").drop("turn")

        def iter_examples() -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
            for label, slots, values in vectors.toLocalIterator(
                prefetchPartitions=True
            ):
                yield np.frombuffer(slots, np.int32), np.frombuffer(
                    values, np.float32
                ), label

        idf = _compute_idf((slots for slots, _, _ in iter_examples()), features.slots)
        for _ in range(epochs):
            for slots, values, label in iter_examples():
                learner.learn(slots, values * idf[slots], label)
    slots, weights = learner.sparse_weights()
    return ToxicityModel(features, learner.bias, slots, weights * idf[slots])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability of label 1 given only the text. Empty texts are scored from the bias alone."""
    features, bias = model.features, model.bias
    weights_broadcast = documents.sparkSession.sparkContext.broadcast(
        (model.slots, model.weights)
    )

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slots, weights = weights_broadcast.value
        slot_mask = np.zeros(features.slots, bool)
        slot_mask[slots] = True
        for texts in batches:
            margins = [np.zeros(0)]
            for block in blocks(
                [pa.record_batch({"data": texts})], "data", _BLOCK_BYTES
            ):
                text_idx, slot, value = features.of(
                    block["data"].to_pylist(), slot_mask
                )
                margins.append(
                    np.bincount(
                        text_idx,
                        value * weights[np.searchsorted(slots, slot)],
                        len(block),
                    )
                )
            yield pa.array(sigmoid(bias + np.concatenate(margins)))

    packed = pack_document(documents, data=text_or_empty().cast("binary"))
    return unpack_document(packed, score=F.arrow_udf(score, "double")("data"))
