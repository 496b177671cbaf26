"""Suffix array construction by Lyndon grouping, and repeated substring detection over a batch of passages."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tierscope.llm.arrays import (
    find_run_starts,
    sliding_minimum,
    expand_runs,
    hash_substrings,
)

_MAX_PHRASE_BYTES = 96
_GRAM_BYTES = 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols` using the GSACA grouping algorithm (Baier, 2016).

    Suffixes are initially grouped by their first symbol. Phase 1 refines the groups until the members
    of each share their longest Lyndon prefix, and phase 2 sorts within each group. After the initial
    grouping, the algorithm runs in linear time, with no symbol renaming or recursion.
    """
    _, rank, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    # A group's ID is its start index in the result. Index 0 holds a sentinel that sorts before all symbols.
    group_starts = np.cumsum(counts) - counts + 1
    group_ids = [*group_starts[rank].tolist(), 0]
    group_sizes = np.zeros(len(group_ids), np.int64)
    group_sizes[0], group_sizes[group_starts] = 1, counts
    previous_smaller = _group_by_lyndon_prefix(group_ids, group_sizes.tolist())
    return np.array(_order_groups(group_ids, previous_smaller)[1:], np.int64)


def _group_by_lyndon_prefix(group_ids: list[int], group_sizes: list[int]) -> list[int]:
    """Refine `group_ids` in place, in descending group order, and return each suffix's previous smaller suffix.

    A group's prefix is complete by the time it is processed. It is then appended to the prefix of each member's
    previous smaller suffix, which moves that suffix to a new group directly after the rest of its old group.
    Position -1 means "none" and indexes the sentinel.
    """
    previous_smaller = [-1] * len(group_ids)
    # Lazy deletion: moved suffixes stay in their old list and are skipped when that group is processed.
    members: dict[int, list[int]] = {}
    for suffix, group_id in enumerate(group_ids):
        members.setdefault(group_id, []).append(suffix)

    for group_id in range(len(group_ids) - 1, 0, -1):
        if not group_sizes[group_id]:
            continue
        repeat_counts: dict[int, int] = {}
        for suffix in members.pop(group_id):
            if group_ids[suffix] == group_id:
                previous = suffix - 1
                while group_ids[previous] >= group_id:
                    previous = previous_smaller[previous]
                previous_smaller[suffix] = previous
                if group_sizes[group_ids[previous]] > 1:
                    repeat_counts[previous] = repeat_counts.get(previous, 0) + 1
        # A suffix followed by consecutive repeats of the prefix is moved once per repeat.
        while repeat_counts:
            moves_by_group: dict[int, list[int]] = {}
            for suffix in repeat_counts:
                moves_by_group.setdefault(group_ids[suffix], []).append(suffix)
            for old_id, moved in moves_by_group.items():
                group_sizes[old_id] -= len(moved)
                new_id = old_id + group_sizes[old_id]
                group_sizes[new_id], members[new_id] = len(moved), moved
                for suffix in moved:
                    group_ids[suffix] = new_id
            repeat_counts = {
                suffix: count - 1
                for suffix, count in repeat_counts.items()
                if count > 1
            }
    return previous_smaller


def _order_groups(group_ids: list[int], previous_smaller: list[int]) -> list[int]:
    """Induce the final order in an ascending scan: each suffix places those whose Lyndon prefix ends at its start."""
    end = len(group_ids) - 1
    order = [end] * len(group_ids)
    next_free = list(range(len(group_ids)))
    placed = [False] * end + [True]
    for suffix in order:
        previous = suffix - 1
        while not placed[previous]:
            group_id = group_ids[previous]
            order[next_free[group_id]], placed[previous] = previous, True
            next_free[group_id] += 1
            previous = previous_smaller[previous]
    return order


def _as_strings(rows: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, or 0 for the first row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)


def _prefix_class_ids(
    order: np.ndarray, lcp: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign each sorted string one class ID per prefix length in `lengths`. Equal prefixes share an ID."""
    class_ids = np.empty((len(order), len(lengths)), np.int32)
    class_ids[order] = np.cumsum(lcp[:, None] < lengths, axis=0, dtype=np.int32)
    return class_ids


def repeated_spans(
    passages: Sequence[bytes], passage_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the passage index, start and stop of each run of `window_size`-byte substrings that occur at least twice.

    Every passage must have at least `window_size` bytes. `passage_counts` gives each one's number of occurrences.

    The suffix array is sparse: it only indexes suffixes at content-defined anchors (minimizers), so equal
    windows have their first anchor at the same offset. The phrase after an anchor is long enough to determine
    the next anchor, so phrase suffixes sort exactly like byte suffixes. Two windows are therefore equal
    if their anchors fall in the same interval of the array with a long enough common prefix, and the few
    bytes before the anchors also match.
    """
    phrase_size = min(_MAX_PHRASE_BYTES, window_size // 2)
    gram_size = min(_GRAM_BYTES, phrase_size // 2)
    lookahead = phrase_size - gram_size
    data = b"".join(passages)
    lengths = np.array([len(passage) for passage in passages])
    ends = np.cumsum(lengths)

    # Each position's next anchor is the n-gram with the lowest hash within `lookahead` positions.
    hashes = hash_substrings(data, gram_size) >> 32 << 32
    next_anchor = sliding_minimum(
        hashes | np.arange(len(hashes), dtype=np.uint64), lookahead
    ).astype(np.uint32)
    passage_idx, offset = expand_runs(lengths - phrase_size + 2)
    candidates = next_anchor[(ends - lengths)[passage_idx] + offset]
    unique_idx = find_run_starts(candidates)
    anchors = candidates[unique_idx].astype(np.int64)
    bytes_left = ends[passage_idx[unique_idx]] - anchors

    # A passage's last phrases are truncated and tagged with their length, so matches cannot cross passages.
    padded = np.frombuffer(bytes(lookahead) + data + bytes(window_size), np.uint8)
    phrases = sliding_window_view(padded, phrase_size + 1)[anchors + lookahead]
    phrases *= np.arange(phrase_size + 1) < bytes_left[:, None]
    phrases[:, -1] = np.minimum(bytes_left, phrase_size)
    order = suffix_array(_as_strings(phrases))

    passage_idx, offset = expand_runs(lengths - window_size + 1)
    starts = (ends - lengths)[passage_idx] + offset
    anchor_idx = np.searchsorted(anchors, next_anchor[starts])
    left_len = next_anchor[starts] - starts
    used = np.bincount(anchor_idx, minlength=len(anchors)) > 0
    remap = np.cumsum(used) - 1
    order = remap[order[used[order]]]
    anchor_idx = remap[anchor_idx]
    anchors = anchors[used]
    bytes_left = bytes_left[used]

    lcp = _common_prefix_lengths(
        sliding_window_view(padded, window_size)[anchors[order] + lookahead]
    )
    lcp = np.minimum(lcp, np.minimum(bytes_left[order], np.roll(bytes_left[order], 1)))
    right_ids = _prefix_class_ids(order, lcp, window_size - np.arange(lookahead))
    left_contexts = sliding_window_view(padded, lookahead)[anchors, ::-1]
    order = np.argsort(_as_strings(left_contexts))
    left_ids = _prefix_class_ids(
        order, _common_prefix_lengths(left_contexts[order]), np.arange(lookahead)
    )

    window_ids = (left_len * (len(anchors) + 1) + right_ids[anchor_idx, left_len]) * (
        len(anchors) + 1
    ) + left_ids[anchor_idx, left_len]
    _, window_ids = np.unique(window_ids, return_inverse=True)
    repeated = np.flatnonzero(
        np.bincount(window_ids, passage_counts[passage_idx])[window_ids] > 1
    )
    runs = find_run_starts(starts[repeated] - np.arange(len(repeated)))
    first = repeated[runs]
    return (
        passage_idx[first],
        offset[first],
        offset[first] + np.diff(runs, append=len(repeated)) + window_size - 1,
    )
