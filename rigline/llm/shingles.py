"""Text shingle sets and the compact profiles that represent them in a similarity join."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from rigline.llm.arrays import is_run_start, sizes_to_offsets, ranges
from rigline.llm.batches import Columns, map_values
from rigline.llm.count_tree import count_vector
from rigline.llm.counters import aggregate_counters
from rigline.llm.words import Words, reduce_sliding_windows

_PROFILE_SCHEMA = "size BIGINT, digest BINARY, counts BINARY, signatures ARRAY<BIGINT>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two texts match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of
    at least ``min_percent`` percent.

    The other settings only affect performance. ``frequency_cells`` is the number of counters used
    to rank shingles by rarity. A task processes about twice ``tile_sets`` count vectors, or twice
    ``cell_shingles`` shingles, at a time. Below a threshold of about 65 percent the join is still
    exact, but nearly all sets of similar size become candidate pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    frequency_cells: int = 1 << 20
    tile_sets: int = 256
    cell_shingles: int = 1 << 17

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1 or self.min_percent > 100:
            raise ValueError(
                "All settings must be positive, and min_percent at most 100."
            )

    @property
    def threshold(self) -> Fraction:
        """The minimum Jaccard similarity for a match."""
        return Fraction(self.min_percent, 100)


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit fingerprints, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle; one with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    offsets = sizes_to_offsets(np.maximum(words.sizes, shingle_size))
    padded_fingerprints = np.zeros(offsets[-1], np.uint64)
    padded_fingerprints[ranges(offsets[:-1], words.sizes)] = words.fingerprints()
    shingles = reduce_sliding_windows(padded_fingerprints, shingle_size).view(np.int64)
    ends = np.where(words.sizes > 0, offsets[1:] - shingle_size + 1, offsets[:-1])
    sorted_shingles = (
        np.sort(shingles[start:end]) for start, end in zip(offsets, ends)
    )
    return [tokens[is_run_start(tokens)] for tokens in sorted_shingles]


def profile_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shingle set's ``size``, ``digest``, ``counts`` and :func:`signatures` per ``row``."""
    shingle_size = similarity.shingle_words
    n_counters = similarity.frequency_cells

    def count_shingles(batch: pa.RecordBatch, counters: np.ndarray) -> None:
        np.add.at(
            counters,
            np.concatenate(compute_shingle_sets(batch["text"], shingle_size))
            % n_counters,
            1,
        )

    frequencies = aggregate_counters(texts.select("text"), count_shingles, n_counters)
    n_more_frequent = n_counters - np.searchsorted(
        np.sort(frequencies), frequencies, side="right"
    )
    rarity = (n_more_frequent * 256 // n_counters).astype(np.uint8)

    def profile_set(tokens: np.ndarray) -> tuple:
        set_signatures = signatures(
            tokens, rarity[tokens % n_counters], similarity.min_percent
        )
        return (
            len(tokens),
            xxhash.xxh3_128_digest(tokens),
            count_vector(tokens).tobytes(),
            set_signatures,
        )

    def profile_batch(batch: pa.Array) -> Columns:
        return list(zip(*map(profile_set, compute_shingle_sets(batch, shingle_size))))

    return map_values(
        texts, texts["text"], profile_batch, _PROFILE_SCHEMA, keep=["row"]
    )


def signatures(tokens: np.ndarray, rarity: np.ndarray, min_percent: int) -> np.ndarray:
    """Compute prefix-filter signatures; any two distinct matching sets share at least one.

    A signature is the fingerprint of one hash bucket of tokens. Matching sets differ in at most
    ``d`` tokens, so with the same bucket count, at most ``d`` buckets differ. Under any global
    ordering of buckets, their prefixes of length ``d + 1`` must then overlap. The smaller set
    determines the bucket count, so the larger emits signatures for every count that could apply.

    Buckets with the most rare tokens are ordered first. Unrelated texts often share a shingle but
    almost never such a bucket, regardless of corpus size. Errors in ``rarity`` only affect speed.
    """

    def max_differing_tokens(size: int) -> int:
        return size * (100 - min_percent) // min_percent

    max_bound = max_differing_tokens(len(tokens))
    min_bound = max_differing_tokens(-(-len(tokens) * min_percent // 100))
    prefixes = [tokens[:0]]
    for bits in range(max(min_bound, 1).bit_length(), max_bound.bit_length() + 1):
        n_buckets = 2 << bits
        bucket_ids = (tokens >> 24) % n_buckets
        bucket_hashes = np.arange(n_buckets, 2 * n_buckets)
        np.add.at(bucket_hashes, bucket_ids, tokens)
        order = np.lexsort((bucket_hashes, -np.bincount(bucket_ids, rarity, n_buckets)))
        prefixes.append(bucket_hashes[order[: max_bound + 1]])
    return np.concatenate(prefixes)
