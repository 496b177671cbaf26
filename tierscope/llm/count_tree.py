"""An R-tree over count vectors that generates candidate pairs for a Jaccard similarity join.

Each set's tokens are hashed into a fixed number of buckets to form a count vector. The intersection size
of two sets is at most the sum of their element-wise minima. The same sum over the upper corners of two
bounding boxes bounds all pairs between them, so entire subtrees can be pruned (Zhang et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tierscope.llm.arrays import find_run_starts

_FANOUT = 4
_PAIR_BATCH_SIZE = 1_024


def build_count_vector(token_hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Count the token hashes in each bucket."""
    return np.bincount(
        (token_hashes % np.uint64(num_buckets)).astype(np.int64), minlength=num_buckets
    ).astype(np.int32)


def meets_jaccard_threshold(
    overlap: np.ndarray | int, size_sum: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check whether two sets sharing `overlap` tokens meet the Jaccard `threshold`, using integer arithmetic."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


@dataclass(frozen=True)
class _TreeLevel:
    """One tree level, storing each node's bounding-box upper corner, set size range and blocking key range."""

    corner: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    first_block: np.ndarray
    last_block: np.ndarray

    def parents(self) -> _TreeLevel:
        starts = np.arange(0, len(self.corner), _FANOUT)
        group_min = np.minimum.reduceat
        group_max = np.maximum.reduceat
        size_bounds = group_min(self.least_size, starts), group_max(
            self.most_size, starts
        )
        return _TreeLevel(
            group_max(self.corner, starts),
            *size_bounds,
            group_min(self.first_block, starts),
            group_max(self.last_block, starts),
        )

    def surviving(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node pairs that may contain a similar pair of sets. Requires `left <= right`."""
        size_sums = self.least_size[left] + self.least_size[right]
        mask = self.last_block[left] >= self.first_block[right]
        mask &= meets_jaccard_threshold(
            np.minimum(self.most_size[left], self.most_size[right]),
            size_sums,
            threshold,
        )
        left, right = left[mask], right[mask]
        mask = meets_jaccard_threshold(
            np.minimum(self.corner[left], self.corner[right]).sum(axis=1),
            size_sums[mask],
            threshold,
        )
        return left[mask], right[mask]


class CountTree:
    """A packed R-tree over one or more `points`. Only points with the same blocking key are paired."""

    def __init__(self, points: np.ndarray, blocking_keys: np.ndarray):
        sizes = points.sum(axis=1)
        self._order = _packing_order(points, sizes, blocking_keys)
        sizes = sizes[self._order]
        blocking_keys = blocking_keys[self._order]
        self._levels = [
            _TreeLevel(points[self._order], sizes, sizes, blocking_keys, blocking_keys)
        ]
        while len(self._levels[-1].corner) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidate_pairs(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded-size batches of unique point pairs whose similarity upper bound meets `threshold`."""
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
        while stack:
            height, left, right = stack.pop()
            if height == 0:
                yield self._order[left[left < right]], self._order[right[left < right]]
                continue
            child_level = self._levels[height - 1]
            left = (left[:, None] * _FANOUT + left_child).ravel()
            right = (right[:, None] * _FANOUT + right_child).ravel()
            is_valid = (left <= right) & (right < len(child_level.corner))
            left, right = child_level.surviving(
                left[is_valid], right[is_valid], threshold
            )
            for start in range(0, len(left), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((height - 1, left[batch], right[batch]))


def _packing_order(
    points: np.ndarray, sizes: np.ndarray, blocking_keys: np.ndarray
) -> np.ndarray:
    """Return the sort-tile packing order: tile each block by set size, then subdivide along successive axes."""
    order = np.lexsort((sizes, blocking_keys))
    max_block_size = np.diff(
        find_run_starts(blocking_keys[order]), append=len(order)
    ).max()
    tile_size = _FANOUT ** int(np.log(max_block_size) / np.log(_FANOUT) / 2 + 1)
    for axis in range(points.shape[1]):
        if tile_size <= _FANOUT:
            break
        order = order[
            np.lexsort(
                (
                    points[order, axis],
                    blocking_keys[order],
                    np.arange(len(order)) // tile_size,
                )
            )
        ]
        tile_size //= _FANOUT
    return order
