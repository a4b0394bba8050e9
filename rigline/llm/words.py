"""Vectorised word splitting and n-gram fingerprinting for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rigline.llm.arrays import sizes_to_offsets, ranges
from rigline.llm.batches import to_utf8_bytes

# Two odd multipliers with well-mixed bits, from the SplitMix64 generator.
_COMBINE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        encoded = tokens.values.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary_fingerprints(self) -> np.ndarray:
        """Return a 64-bit fingerprint for each distinct word, stable across tasks."""
        words = to_utf8_bytes(self.vocabulary)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))

    def fingerprints(self) -> np.ndarray:
        """Return the fingerprint of the word at each position."""
        return self.vocabulary_fingerprints()[self.codes]

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of sliding windows within each text, and the count per text."""
        counts = np.maximum(self.sizes - window_size + 1, 0)
        return ranges(self.offsets[:-1], counts), counts


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two fingerprint arrays elementwise using an order-sensitive hash."""
    mixed = first * _COMBINE_MULTIPLIER + second
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX_MULTIPLIER
    return mixed


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, merge=combined
) -> np.ndarray:
    """Reduce each sliding window to a single value, by default its fingerprint.

    The window size up to doubles at each step, so the windows passed to ``merge`` may overlap.
    """
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge(values[:-step], values[step:])
        current_size += step
    return values
