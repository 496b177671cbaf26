"""Hashed word shingle sets, and blocking signatures such that any two similar sets share at least one."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import numpy as np

from tierscope.llm.arrays import mix64, find_run_starts, expand_runs, hash_words


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of `width` words, as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    word_hashes, word_counts = hash_words(texts)
    text_idx, position = expand_runs(word_counts)
    padded = np.zeros(len(word_hashes) + (len(texts) + 1) * width, np.uint64)
    starts = np.cumsum(word_counts + width) - word_counts - width
    padded[starts[text_idx] + position] = word_hashes
    hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        hashes = mix64(hashes + padded[shift : shift - width])
    stops = starts + np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    sorted_hashes = (np.sort(hashes[start:stop]) for start, stop in zip(starts, stops))
    return [values[find_run_starts(values)] for values in sorted_hashes]


def _max_symmetric_difference(size: int, threshold: Fraction) -> int:
    """Return the maximum symmetric difference of two similar sets when either has `size` shingles."""
    return size * (threshold.denominator - threshold.numerator) // threshold.numerator


def _partition_bits(size: int, threshold: Fraction) -> int:
    return (3 * _max_symmetric_difference(size, threshold) // 2).bit_length()


def compute_signatures(
    shingles: np.ndarray, is_rare: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return signatures for a sorted shingle set. Sets with Jaccard similarity >= `threshold` share at least one.

    The hash range is split into as many partitions as the smaller set of a pair requires, and each
    partition's contents form a signature. Similar sets differ in at most d shingles, and so in at most d
    signatures. In any fixed order, their first common signature is therefore among the first d + 1 of each
    (prefix filtering). Partitions with more rare shingles come first, so that common phrases do not make
    unrelated sets candidate pairs. The guarantee holds for any `is_rare` that depends only on the shingle.
    If both sets have too few non-empty partitions, individual shingles are used as a fallback.
    """
    if len(shingles) == 0:
        return shingles
    prefix_length = _max_symmetric_difference(len(shingles), threshold) + 1
    min_match_size = math.ceil(len(shingles) * threshold)
    signatures = []
    for bits in range(
        _partition_bits(min_match_size, threshold),
        _partition_bits(len(shingles), threshold) + 1,
    ):
        starts = find_run_starts(shingles >> 1 >> (63 - bits))
        partition_hashes = np.add.reduceat(shingles, starts)
        rare_counts = np.add.reduceat(is_rare, starts)
        signatures.append(
            partition_hashes[
                np.lexsort((partition_hashes, -rare_counts))[:prefix_length]
            ]
        )
        if len(starts) < prefix_length:
            signatures.append(
                shingles[np.argsort(~is_rare, kind="stable")[:prefix_length]]
            )
    sorted_signatures = np.sort(np.concatenate(signatures))
    return sorted_signatures[find_run_starts(sorted_signatures)]
