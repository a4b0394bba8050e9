"""Split texts into passages and extract frequency features and hashed words for each passage."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa

from rigline.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, ranges
from rigline.llm.attention import Instances
from rigline.llm.batches import flatten_bytes
from rigline.llm.words import Words, combined, reduce_sliding_windows

# Bytes are counted by class, with one per punctuation mark and UTF-8 lead bytes by sequence length.
_BYTE_CLASSES = [
    *(
        chars.encode()
        for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits)
    ),
    *(mark.encode() for mark in string.punctuation),
    *(
        bytes(range(*span))
        for span in ((0xC0, 0xE0), (0xE0, 0xF0), (0xF0, 0x100), (0, 0x100))
    ),
]
_BYTE_CLASS_LOOKUP = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES].index(True)
        for byte in range(256)
    ]
)
_WORD_LENGTH_BINS = 16
_REPEAT_LENGTHS = (1, 2, 5)

N_FEATURES = len(_BYTE_CLASSES) + _WORD_LENGTH_BINS + len(_REPEAT_LENGTHS) + 2
# Number of word hash buckets. Bucket 0 is reserved for padding short passages.
WORD_BUCKETS = 1 << 16


def extract_passage_features(
    texts: pa.Array, passage_words: int
) -> tuple[Instances, np.ndarray]:
    """Return each passage's features and hashed words, and each text's passage offsets.

    Each passage has :data:`N_FEATURES` features in [0, 1]. Texts are split evenly into
    non-overlapping passages of at most ``passage_words`` words. A text with no words produces a
    single all-zero passage.
    """
    words = Words.of(texts)
    passage_counts = np.maximum(-(-words.sizes // passage_words), 1)
    offsets = sizes_to_offsets(passage_counts)
    text_ids = sizes_to_segment_ids(words.sizes)
    passage_ids = (
        offsets[text_ids]
        + ranges(0, words.sizes) * passage_counts[text_ids] // words.sizes[text_ids]
    )
    sizes = np.bincount(passage_ids, minlength=offsets[-1])

    def histogram(row_ids: np.ndarray, bin_ids: np.ndarray, n_bins: int) -> np.ndarray:
        counts = np.bincount(row_ids * n_bins + bin_ids, minlength=len(sizes) * n_bins)
        counts = counts.reshape(-1, n_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def word_fraction(positions: np.ndarray) -> np.ndarray:
        return np.bincount(passage_ids[positions], minlength=len(sizes)) / np.maximum(
            sizes, 1
        )

    def find_repeated_ngrams(length: int) -> np.ndarray:
        starts, _ = words.windows(length)
        ngram_hashes = combined(
            reduce_sliding_windows(fingerprints, length)[starts],
            text_ids[starts].view(np.uint64),
        )
        return starts[pd.Series(ngram_hashes).duplicated().to_numpy()]

    fingerprints, (bigram_starts, _) = words.fingerprints(), words.windows(2)
    data, byte_offsets = flatten_bytes(words.vocabulary.take(words.codes))
    lengths = np.diff(byte_offsets)
    features = [
        histogram(
            np.repeat(passage_ids, lengths),
            _BYTE_CLASS_LOOKUP[data],
            len(_BYTE_CLASSES),
        ),
        histogram(
            passage_ids, np.minimum(lengths, _WORD_LENGTH_BINS) - 1, _WORD_LENGTH_BINS
        ),
        *(word_fraction(find_repeated_ngrams(length)) for length in _REPEAT_LENGTHS),
        word_fraction(
            bigram_starts[words.codes[bigram_starts] == words.codes[bigram_starts + 1]]
        ),
        sizes / passage_words,
    ]
    buckets = np.zeros((len(sizes), passage_words), np.uint16)
    buckets[passage_ids, ranges(0, sizes)] = 1 + fingerprints % np.uint64(
        WORD_BUCKETS - 1
    )
    return (
        Instances(np.sqrt(np.column_stack(features), dtype=np.float32), buckets),
        offsets,
    )
