"""64-bit SimHash fingerprints of sliding word windows, and multi-index Hamming search, as Spark expressions.

A fingerprint bit is set if it is set in the majority of the window's word hashes. The 64 one-byte vote
counters are packed into eight longs, so counting a window's votes takes eight sums.

For search, a fingerprint is split into four 16-bit blocks. Fingerprints within Hamming distance r have
a block within distance r div 4, so indexing each block with all its neighbours within that distance
finds every match with an equi-join (Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Windows start at every third word. Sizes are multiples of the stride, and small enough for one-byte vote counters.
STRIDE = 3
WINDOW_SIZES = (3, 6, 9, 12, 18, 24, 36, 48, 72, 96)

_PIECE_STRIDES = 4
_LANES = range(8)
_LANE_LSB_MASK = 0x0101010101010101
_BLOCKS, _BLOCK_BITS = 4, 16


def window_size_for(n_words: Column) -> Column:
    """Return the largest size for which a passage of `n_words` words contains a full window at any alignment."""
    return F.array_max(
        F.filter(F.lit(list(WINDOW_SIZES)), lambda size: size + STRIDE - 1 <= n_words)
    )


def _fingerprint_sql(votes: Sequence[str], size: int) -> str:
    # The bias carries into a counter's top bit once its count exceeds half the window size. Setting the bias's
    # sign bit prevents overflow but inverts the top counter's result, so the final XOR flips that byte back.
    bias = (127 - size // 2) * _LANE_LSB_MASK - 2**63
    lane_exprs = [
        f"(((({expr} + {bias}L) >>> 7) & {_LANE_LSB_MASK}L) << {lane})"
        for lane, expr in enumerate(votes)
    ]
    return f"({' | '.join(lane_exprs)}) ^ {-(2**56)}L"


def _pieces(size: int) -> list[tuple[int, int]]:
    """Split a window into (offset, length) segments, in strides. Segments are reused across window sizes."""
    n_strides = size // STRIDE
    return [
        (offset, min(_PIECE_STRIDES, n_strides - offset))
        for offset in range(0, n_strides, _PIECE_STRIDES)
    ]


def window_fingerprints(
    texts_df: DataFrame, keys: Sequence[str], sizes: Sequence[int]
) -> DataFrame:
    """Return each window's `start`, `size` and `fingerprint`, for texts with a `words` array, identified by `keys`.

    The fingerprint is meaningless for a window that runs past the end of its text.
    """
    starts = F.expr(f"sequence(0, size(words) - {STRIDE}, {STRIDE})")
    starts_df = texts_df.select(
        *keys,
        "words",
        F.explode(F.when(F.size("words") >= STRIDE, starts)).alias("start"),
    )
    hashes = [f"hash_{shift}" for shift in range(STRIDE)]
    hashed_df = starts_df.selectExpr(
        *keys,
        "start",
        *[f"xxhash64(words[start + {n}]) AS {h}" for n, h in enumerate(hashes)],
    )
    lane_exprs = [
        " + ".join(f"(({name} >>> {lane}) & {_LANE_LSB_MASK}L)" for name in hashes)
        for lane in _LANES
    ]
    votes_df = hashed_df.selectExpr(
        *keys,
        "start",
        *[f"{expr} AS lane_{lane}" for lane, expr in enumerate(lane_exprs)],
    )

    window_spec = Window.partitionBy(*keys).orderBy("start")
    segments = sorted({segment for size in sizes for segment in _pieces(size)})
    # Spark recomputes a sliding frame for every row, so sum only short frames and fetch later segments with `lead`.
    sum_cols = [
        F.sum(f"lane_{lane}")
        .over(window_spec.rowsBetween(0, length - 1))
        .alias(f"votes_0_{length}_{lane}")
        for length in sorted({length for _, length in segments})
        for lane in _LANES
    ]
    lead_cols = [
        F.lead(f"votes_0_{length}_{lane}", offset)
        .over(window_spec)
        .alias(f"votes_{offset}_{length}_{lane}")
        for offset, length in segments
        for lane in _LANES
        if offset
    ]
    vote_cols = [
        f"votes_{offset}_{length}_{lane}"
        for offset, length in segments
        for lane in _LANES
    ]
    summed_df = votes_df.select(*keys, "start", *sum_cols).select("*", *lead_cols)
    filled_df = summed_df.selectExpr(
        *keys, "start", *[f"coalesce({name}, 0) AS {name}" for name in vote_cols]
    )

    def fingerprint(size: int) -> Column:
        votes = [
            " + ".join(
                f"votes_{offset}_{length}_{lane}" for offset, length in _pieces(size)
            )
            for lane in _LANES
        ]
        return F.expr(_fingerprint_sql(votes, size))

    windows_df = filled_df.select(
        *keys,
        "start",
        F.posexplode(F.array(*map(fingerprint, sizes))).alias("which", "fingerprint"),
    )
    return windows_df.select(
        *keys, "start", F.lit(list(sizes))[F.col("which")].alias("size"), "fingerprint"
    )


def block_slots() -> Column:
    """Return one join key (slot) per block, from a window's `size` and `fingerprint`. Different sizes never collide."""
    slots = [
        f"((size * {_BLOCKS} + {block}) << {_BLOCK_BITS}) | "
        f"((fingerprint >>> {block * _BLOCK_BITS}) & {2**_BLOCK_BITS - 1})"
        for block in range(_BLOCKS)
    ]
    return F.array(*map(F.expr, slots))


def build_hamming_index(windows_df: DataFrame, radius: int) -> DataFrame:
    """Explode each window into one row per `slot` needed to match any fingerprint within `radius` bits."""
    bit_sets = [
        bits
        for count in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    ]
    flip_masks = F.lit([sum(1 << bit for bit in bits) for bits in bit_sets])
    exploded_df = windows_df.withColumn("slot", F.explode(block_slots())).withColumn(
        "flip", F.explode(flip_masks)
    )
    return exploded_df.withColumn("slot", F.col("slot").bitwiseXOR(F.col("flip"))).drop(
        "flip"
    )


def join_within_radius(
    windows_df: DataFrame, index_df: DataFrame, radius: int
) -> DataFrame:
    """Join windows to indexed windows of the same size within Hamming distance `radius`, once per matching block."""
    lookup_df = index_df.drop("size").withColumnRenamed("fingerprint", "indexed")
    candidates_df = windows_df.withColumn("slot", F.explode(block_slots())).join(
        lookup_df, "slot"
    )
    return candidates_df.filter(
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("indexed"))) <= radius
    )
