"""Vectorized computation of exact intersection sizes for many pairs of sets."""

from itertools import pairwise

import numpy as np

from rigline.llm.arrays import (
    is_run_start,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    run_offsets,
)

_WORDS_AT_ONCE = 1 << 20


class SharedTokenBitsets:
    """Token sets encoded as bitsets, with one bit per token shared by multiple sets in a group.

    Comparing two sets takes one operation per 64 shared tokens. Tokens unique to a set are omitted.
    """

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray):
        tokens = np.concatenate(sets)
        set_ids = sizes_to_segment_ids([*map(len, sets)])
        order = np.lexsort((tokens, groups[set_ids]))
        tokens, set_ids = tokens[order], set_ids[order]
        counts = np.diff(run_offsets(groups[set_ids], tokens))
        set_ids = set_ids[np.repeat(counts > 1, counts)]
        token_ids = sizes_to_segment_ids(counts[counts > 1])

        group_starts = np.maximum.accumulate(token_ids * is_run_start(groups[set_ids]))
        word_idx, bit_idx = np.divmod(token_ids - group_starts, 64)
        widths = np.ones(groups.max() + 1, np.int64)
        np.maximum.at(widths, groups[set_ids], word_idx + 1)
        self._widths = widths[groups]
        self._offsets = sizes_to_offsets(self._widths)
        self._words = np.zeros(self._offsets[-1], np.uint64)
        np.add.at(
            self._words,
            self._offsets[set_ids] + word_idx,
            np.uint64(1) << bit_idx.view(np.uint64),
        )

    def overlaps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair of same-group sets ``a[i]`` and ``b[i]``."""
        widths = self._widths[a]
        counts = np.empty(len(a), np.int64)
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(widths)[:-1] // _WORDS_AT_ONCE)
        ):
            batch_widths = widths[start:end]
            left, right = (
                self._words[ranges(self._offsets[ids[start:end]], batch_widths)]
                for ids in (a, b)
            )
            popcounts = np.bitwise_count(left & right)
            counts[start:end] = np.add.reduceat(
                popcounts, sizes_to_offsets(batch_widths)[:-1], dtype=np.int64
            )
        return counts


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the connected components of each node pair in place (union-find).

    On entry and on return, ``roots`` maps each node to the smallest node in its component.
    """
    while (disconnected := roots[a] != roots[b]).any():
        a = roots[a[disconnected]]
        b = roots[b[disconnected]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
