"""Small numpy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = ord(" ")
# Texts are hashed in parts of about this size, whose arrays fit the processor's cache.
_CACHE_CHUNK_BYTES = 2**17
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_translation_table(separators: str = string.whitespace) -> bytes:
    """A byte table that lower-cases A to Z and turns the ASCII `separators` into spaces."""
    before = string.ascii_uppercase + separators
    after = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(before.encode(), after.encode())


_DEFAULT_TRANSLATION_TABLE = build_translation_table()


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, with the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay runs of `counts` items end to end, and give each item's run and its place in that run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - (np.cumsum(counts) - counts)[run]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    begins = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=begins[1:])
    return np.flatnonzero(begins)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of some non-negative 64-bit `values` in order, and the position of each value among them.

    A plain sort with the index in the low bits is several times faster than `np.unique`. The rare
    values that differ only in the bits given up for that are put right by a second sort.
    """
    index_bits = len(values).bit_length()
    packed = values.view(np.uint64) >> max(
        int(values.max(initial=0)).bit_length() + index_bits - 64, 0
    )
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= 2**index_bits - 1
    order = packed.view(np.int64)
    ordered = values.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = values.take(order)
    starts = find_run_starts(ordered)
    numbers = np.empty(len(values), np.int32)
    numbers[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(values))
    )
    return ordered[starts], numbers.astype(np.int64)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _sliding_uint64_view(data: bytes) -> np.ndarray:
    """At every position, the number that the eight bytes from there on spell."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_substrings(data: bytes, width: int) -> np.ndarray:
    """A 64-bit hash of every `width` bytes in a row, built by doubling the width."""
    covered = min(width, 8)
    hashes = (
        _sliding_uint64_view(data)[: max(len(data) - covered + 1, 0)]
        & _LOW_BYTE_MASKS[covered]
    )
    hashes = (hashes + 1) * np.uint64(0x9E3779B97F4A7C15)
    while covered < width:
        step = min(covered, width - covered)
        front = hashes[:-step]
        hashes = (front ^ (front >> 29)) * np.uint64(
            0xBF58476D1CE4E5B9 + 2 * covered
        ) + hashes[step:]
        covered += step
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every `width` values in a row."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def hash_words(
    texts: Sequence[bytes], fold: bytes = _DEFAULT_TRANSLATION_TABLE
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of one or more UTF-8 `texts`, end to end, and the number of words of each text."""
    starts = find_run_starts(
        np.cumsum([len(text) for text in texts]) // _CACHE_CHUNK_BYTES
    ).tolist()
    parts = [
        _hash_words_chunk(texts[start:stop], fold)
        for start, stop in zip(starts, [*starts[1:], None])
    ]
    return tuple(map(np.concatenate, zip(*parts)))


def _hash_words_chunk(
    texts: Sequence[bytes], fold: bytes
) -> tuple[np.ndarray, np.ndarray]:
    data = b" ".join([b"", *texts, b""]).translate(fold)
    borders = find_run_starts(np.frombuffer(data, np.uint8) != _SPACE)
    eight_bytes = _sliding_uint64_view(data)
    starts = borders[1::2]
    lengths = borders[2::2] - borders[1::2]

    def piece_hashes(at: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        content = eight_bytes[at] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip")
        return mix64(
            content + bytes_left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )

    hashes = piece_hashes(starts, lengths)
    long = np.flatnonzero(lengths > 8)
    word, piece = expand_runs((lengths[long] - 1) >> 3)
    word, skipped = long[word], 8 * piece + 8
    np.add.at(
        hashes, word, piece_hashes(starts[word] + skipped, lengths[word] - skipped)
    )
    return hashes, np.diff(
        np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts])), prepend=0
    )


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices with about `max_bytes` in `column`, which bounds what a task works on at once."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Like `blocks` for rows sorted by the number `key`, but equal keys stay together. The caller bounds a group."""
    held: list[pa.RecordBatch] = []
    for block in blocks(batches, column, max_bytes):
        keys = block[key].to_numpy()
        last_group = find_run_starts(keys)[-1]
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, block.slice(0, last_group)])
            held = []
        held.append(block.slice(last_group))
    if held:
        yield pa.Table.from_batches(held)
