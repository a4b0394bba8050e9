"""An R-tree over count vectors for set similarity joins (Zhang et al., 2017).

Tokens are hashed into groups, and each set is represented by its vector of token counts per group.
The overlap of two sets is at most the sum of their element-wise minima. The upper corner of a
bounding box gives the same bound for all its points, so a join can prune entire pairs of subtrees.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

GROUPS = 128

# Join side bit flags. A pair must cover both sides to be emitted; self-joins mark every point BOTH.
LEFT, RIGHT, BOTH = 1, 2, 3

_FAN_OUT = 4
_PAIR_BATCH_SIZE = 1 << 13


def count_vector(tokens: np.ndarray) -> np.ndarray:
    """Count tokens per group, capped at 255. Any excess is recovered from the set size."""
    counts = np.bincount((tokens >> 32) % GROUPS, minlength=GROUPS)
    return np.minimum(counts, 255).astype(np.uint8)


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether two sets with this overlap meet the Jaccard threshold, using exact arithmetic."""
    return threshold.denominator * overlap >= threshold.numerator * (
        summed_sizes - overlap
    )


class _Boxes(NamedTuple):
    """Bounding boxes of one tree level. ``least_*`` fields are lower bounds, the rest upper bounds."""

    least_join: np.ndarray
    least_size: np.ndarray
    join: np.ndarray
    size: np.ndarray
    counts: np.ndarray
    excess: np.ndarray
    sides: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.size), _FAN_OUT)
        reducers = [np.minimum] * 2 + [np.maximum] * 4 + [np.bitwise_or]
        return _Boxes(
            *(
                reducer.reduceat(values, starts)
                for reducer, values in zip(reducers, self)
            )
        )

    def surviving(
        self, a: np.ndarray, b: np.ndarray, threshold: Fraction
    ) -> list[np.ndarray]:
        """Filter box pairs, given with ``a <= b``, to those that may contain a similar pair of sets."""
        may_join = (self.join[a] >= self.least_join[b]) & (
            self.sides[a] | self.sides[b] == BOTH
        )
        a, b = a[may_join], b[may_join]
        overlap = np.minimum(self.counts[a], self.counts[b]).sum(
            axis=1, dtype=np.uint16
        )
        overlap = overlap + np.minimum(self.excess[a], self.excess[b])
        overlap = np.minimum(overlap, np.minimum(self.size[a], self.size[b]))
        may_match = meets_jaccard_threshold(
            overlap, self.least_size[a] + self.least_size[b], threshold
        )
        return [a[may_match], b[may_match]]


class CountTree:
    """A packed R-tree over the points of many independent joins, with the join id as a dimension."""

    def __init__(
        self,
        join_ids: np.ndarray,
        sides: np.ndarray,
        sizes: np.ndarray,
        counts: np.ndarray,
    ):
        self._order = np.lexsort((counts[:, 1], counts[:, 0], sizes, sides, join_ids))
        excess = sizes - counts.sum(axis=1, dtype=np.int64)
        points = (join_ids, sizes, join_ids, sizes, counts, excess, sides)
        self._levels = [_Boxes(*(values[self._order] for values in points))]
        while len(self._levels[-1].size) > 1:
            self._levels.append(self._levels[-1].parents())

    def candidates(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of point pairs that share a join id and pass the overlap bound."""
        root = np.zeros(1, np.int64)
        first_child, second_child = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            level, a, b = stack.pop()
            a, b = self._levels[level].surviving(a, b, threshold)
            if level == 0:
                yield self._order[a[a < b]], self._order[b[a < b]]
                continue
            a = a[:, None] * _FAN_OUT + first_child
            b = b[:, None] * _FAN_OUT + second_child
            is_valid = (a <= b) & (b < len(self._levels[level - 1].size))
            a, b = a[is_valid], b[is_valid]
            for start in range(0, len(a), _PAIR_BATCH_SIZE):
                batch = slice(start, start + _PAIR_BATCH_SIZE)
                stack.append((level - 1, a[batch], b[batch]))
