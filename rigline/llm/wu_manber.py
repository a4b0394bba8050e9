"""Multi-pattern search over a sequence of symbols (Wu and Manber, 1994).

A cursor reads the *block* of symbols ending at its position. The shift table gives the distance it
can advance before that block could be part of a pattern. When the shift is 0, the block's bucket
lists the candidate patterns, sorted by prefix hash, and those with a matching hash are compared
with the text. Hashes only prune candidates; every match is verified by exact comparison.
"""

import numpy as np

from rigline.llm.arrays import is_run_start, ranges
from rigline.llm.words import combined

_MAX_BLOCK_LENGTH = 3
# The text is split into lanes of this length, so NumPy can advance all their cursors at once.
_LANE_SIZE = 128
_HALF_WORD_BITS = np.uint64(32)


class PatternSet:
    """A deduplicated search index of the patterns ``symbols[start : start + length]``.

    ``numbers`` holds, for each of the given starts, the pattern ID reported by :meth:`search`.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self._block = min(length // 2 + 1, _MAX_BLOCK_LENGTH)
        max_shift = length - self._block + 1
        # Keep the load factor low so that unrelated blocks rarely collide with pattern blocks.
        n_blocks = min(len(symbols), len(starts) * max_shift)
        self._slot_bits = np.uint64(min(max((4 * n_blocks).bit_length(), 10), 32))
        n_slots = 1 << int(self._slot_bits)
        self._shifts = np.full(n_slots, max_shift, np.min_scalar_type(max_shift))
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(symbols, starts + length - 1 - shift)] = shift

        keys = self._keys(symbols, starts)
        columns = [symbols[starts + offset] for offset in range(length)]
        order = np.lexsort([*columns, keys])
        is_new_pattern = is_run_start(*(column[order] for column in columns))
        unique_indices = order[is_new_pattern]
        self._symbols = symbols
        self._starts = starts[unique_indices]
        self._buckets = keys[unique_indices]
        self.numbers = np.empty(len(starts), np.int32)
        self.numbers[order] = np.cumsum(is_new_pattern) - 1

    def __len__(self) -> int:
        return len(self._starts)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and pattern IDs of all matches, including overlapping ones."""
        starts = self.possible_ends(text) - (self.length - 1)
        keys = self._keys(text, starts)
        bucket_starts = np.searchsorted(self._buckets, keys)
        bucket_sizes = np.searchsorted(self._buckets, keys, "right") - bucket_starts
        starts = np.repeat(starts, bucket_sizes)
        pattern_ids = ranges(bucket_starts, bucket_sizes)
        for offset in range(self.length):
            is_match = (
                text[starts + offset]
                == self._symbols[self._starts[pattern_ids] + offset]
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def possible_ends(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match end positions that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(text), _LANE_SIZE)
        limits = np.minimum(cursors + _LANE_SIZE, len(text))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_lane = cursors < limits
            cursors = cursors[in_lane]
            limits = limits[in_lane]
        return np.concatenate(candidates)

    def _slots(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = _compute_hashes(text, ends - (self._block - 1), self._block)
        return hashes >> (np.uint64(64) - self._slot_bits)

    def _keys(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Pack the last block's bucket (high bits) and the prefix hash (low bits) into keys."""
        prefix_hashes = _compute_hashes(text, starts, self.length - self._block)
        return (
            self._slots(text, starts + self.length - 1) << _HALF_WORD_BITS
            | prefix_hashes >> _HALF_WORD_BITS
        )


def _compute_hashes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.ones(len(starts), np.uint64)
    for offset in range(length):
        hashes = combined(hashes, text[starts + offset].astype(np.uint64))
    return hashes
