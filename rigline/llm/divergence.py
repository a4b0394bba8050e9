"""Measure how each source's term distribution diverges from its language and from other sources.

Terms are counted map-side, so texts are never shuffled. The counts are hash-partitioned by term
into shards, whose number grows with the input, so a skewed language, source or term is either
spread across the cluster or aggregated incrementally. A divergence is a sum over terms, so each
shard computes a partial sum from its own counts and needs only per-source totals from the others.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions.aggregates import sum_or_zero
from rigline.llm import term_counts
from rigline.llm.arrays import sizes_to_offsets, ranges
from rigline.llm.batches import Columns, to_list_array, map_partitions, split_batches
from rigline.llm.columns import sanitize_text
from rigline.operators.keyed import attach
from rigline.operators.rows import union_by_name
from rigline.sources.scratch import stage, stage_with_cleanup

_GROUP_KEY = ("lang", "source")
_SHARD_KEY = ("lang", "shard")
_BLOCK_SCHEMA = """lang STRING, source STRING, shard BIGINT, terms STRING, occurrences ARRAY<BIGINT>,
    documents ARRAY<BIGINT>"""
_SCORE_SCHEMA = """lang STRING, source STRING, part STRING,
    scores ARRAY<STRUCT<item: STRING, value: BIGINT>>"""

# Limits a shard to about a quarter of the distinct terms that one input partition can hold.
_SHARDS_PER_PARTITION = 4
# A task flushes its partial counts once it has buffered this many.
_MAX_PARTIAL_COUNTS = 400_000
# Scores are stored in arrays of this length to avoid repeating the group key for every score.
_SCORES_PER_ROW = 256
# Number of probability levels compared against all sources in one vectorized step.
_LEVEL_BATCH_SIZE = 64
# Exclusive upper bound on a probability expressed in billionths.
_UPPER_SENTINEL = 1 << 30


def compute_source_divergence(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    shards: int | None = None,
) -> DataFrame:
    """Rank the most divergent sources and most distinctive terms for each ``lang`` and ``source``.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary is the terms that occur in at least ``min_documents`` of its rows. Their
    :func:`smoothed_probabilities` in a source, ``p``, are compared with a reference, ``q``, using
    the chi-square term ``(p - q)² // q``. All arithmetic uses integers, so results do not depend
    on how the input is partitioned.

    Where ``part`` is "pair", ``item`` is each other source in the language and ``value`` is the sum
    over the vocabulary. Where it is "term", the items are the ``top_terms`` highest-scoring terms
    among those more probable in the source than in the language overall. ``rank`` starts at 1 and
    orders by descending value, breaking ties by item in UTF-8 order.

    A null text, language or source is treated as the empty string. A source without terms still
    gets pair rows, whose values are 0 if the language's vocabulary is empty. Duplicate rows count
    as separate documents. Texts are never truncated, other columns are ignored regardless of name,
    and empty input yields no rows. ``shards`` affects only how the work is partitioned.
    """
    group_columns = [sanitize_text(name).alias(name) for name in _GROUP_KEY]
    texts = docs.select(*group_columns, sanitize_text().alias("text"))
    if shards is None:
        shards = _SHARDS_PER_PARTITION * max(texts.rdd.getNumPartitions(), 1)
    if shards < 1 or top_terms < 0:
        raise ValueError("shards must be positive, and top_terms must not be negative.")

    def merge_shard(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_and_filter_blocks(blocks, min_documents)

    def score_shard(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _ShardDistributions(pa.Table.from_batches(rows)).scores(top_terms)

    def aggregate_counts() -> DataFrame:
        partial_counts = map_partitions(
            texts, partial(_build_partial_blocks, shards=shards), _BLOCK_SCHEMA
        )
        schema = f"{_BLOCK_SCHEMA}, total BIGINT, shard_terms BIGINT"
        return partial_counts.groupBy(*_SHARD_KEY).applyInArrow(merge_shard, schema)

    def compute_scores() -> DataFrame:
        filtered_counts = stage_with_cleanup(docs.sparkSession, aggregate_counts)
        # Union the totals with each shard's blocks as extra rows to avoid a broadcast.
        rows = union_by_name(
            [
                filtered_counts,
                _totals_by_shard(texts.select(*_GROUP_KEY), filtered_counts),
            ]
        )
        scores = stage(
            rows.groupBy(*_SHARD_KEY).applyInArrow(score_shard, _SCORE_SCHEMA),
            split_by="part",
        )
        return _aggregate_scores(
            scores.select(*_GROUP_KEY, "part", F.inline("scores")), top_terms
        )

    return stage_with_cleanup(docs.sparkSession, compute_scores)


def smoothed_probabilities(
    counts: np.ndarray | int, totals: np.ndarray | int, n_terms: int
) -> np.ndarray:
    """Return Laplace-smoothed probabilities in billionths, always greater than 0.

    Computes ``1 + 10⁹ (count + 1) // (total + n_terms)``. Three-step long division avoids 64-bit
    overflow for totals up to 9 × 10¹⁵.
    """
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, totals + n_terms)
        quotient = 1000 * quotient + digits
    return quotient + 1


def _chi_square(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return exact integer sums per group; ``bincount`` would accumulate in floating point."""
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, group_ids, values)
    return sums


def _build_partial_blocks(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[Columns]:
    batch_counts = map(term_counts.count_terms, split_batches(batches, "text"))
    for counts in filter(
        len, term_counts.merge_count_tables(batch_counts, _MAX_PARTIAL_COUNTS)
    ):
        yield term_counts.encode_count_blocks(
            counts, term_counts.assign_term_shards(counts["term"], shards)
        ).columns


def _merge_and_filter_blocks(
    blocks: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Merge a shard's partial blocks into one per source, dropping terms below ``min_documents``."""
    first_batch = next(blocks)
    tables = map(
        term_counts.from_blocks, split_batches(chain([first_batch], blocks), "terms")
    )
    [counts] = term_counts.merge_count_tables(tables)
    term_ids = term_counts.factorize_values(counts["term"])
    is_frequent = (
        _sum_by_group(term_ids, counts["documents"].to_numpy(), term_ids.max() + 1)
        >= min_documents
    )
    if filtered_counts := counts.filter(is_frequent[term_ids]):
        merged = term_counts.encode_count_blocks(
            filtered_counts,
            np.full(len(filtered_counts), first_batch["shard"][0].as_py()),
        )
        occurrences = merged["occurrences"]
        totals = np.add.reduceat(
            occurrences.values.to_numpy(), occurrences.offsets.to_numpy()[:-1]
        )
        merged = merged.append_column("total", pa.array(totals))
        yield merged.append_column(
            "shard_terms", pa.array(np.full(len(merged), is_frequent.sum()))
        )


def _totals_by_shard(groups: DataFrame, filtered_counts: DataFrame) -> DataFrame:
    """Replicate each source's ``total`` and its language's ``n_terms`` to that language's shards.

    A language with an empty vocabulary gets one empty shard.
    """
    totals = union_by_name(
        [groups, filtered_counts.select(*_GROUP_KEY, "total")]
    ).groupBy(*_GROUP_KEY)
    shards = filtered_counts.select(*_SHARD_KEY, "shard_terms").distinct()
    vocab_sizes = shards.groupBy("lang").agg(F.sum("shard_terms").alias("n_terms"))
    shards_with_vocab_size = attach(shards.select(*_SHARD_KEY), vocab_sizes, ["lang"])
    joined = attach(
        totals.agg(sum_or_zero("total").alias("total")),
        shards_with_vocab_size,
        ["lang"],
        "left",
    )
    return joined.fillna(0, ["shard", "n_terms"])


class _ShardDistributions:
    """Sparse term distributions for one shard of a language, as source, term and probability arrays.

    Terms with a zero count take their source's ``unseen`` probability. Terms with equal probability
    within a source form a *level*, and there are far fewer levels than nonzero counts.
    """

    def __init__(self, rows: pa.Table):
        is_block = rows["terms"].is_valid()
        counts = term_counts.from_blocks(rows.filter(is_block))
        sources = rows.filter(pc.invert(is_block))
        totals = sources["total"].to_numpy()
        n_terms = max(sources["n_terms"][0].as_py(), 1)
        occurrences = counts["occurrences"].to_numpy()
        encoded_terms = counts["term"].combine_chunks().dictionary_encode()

        self.lang = rows["lang"][0]
        self.sources = sources["source"].combine_chunks()
        self.vocabulary = encoded_terms.dictionary
        self.term = encoded_terms.indices.to_numpy()
        self.source = pc.index_in(counts["source"], self.sources).to_numpy()
        self.probability = smoothed_probabilities(
            occurrences, totals[self.source], n_terms
        )
        self.unseen = smoothed_probabilities(0, totals, n_terms)
        language_counts = _sum_by_group(self.term, occurrences, len(self.vocabulary))
        self.in_language = smoothed_probabilities(
            language_counts, totals.sum(), n_terms
        )

        level_keys = self.source.astype(np.int64) * _UPPER_SENTINEL + self.probability
        levels, level_ids, self.level_size = np.unique(
            level_keys, return_inverse=True, return_counts=True
        )
        self.level_source, self.level_probability = np.divmod(levels, _UPPER_SENTINEL)
        self.levels_by_term = level_ids[np.argsort(self.term)]
        self.term_offsets = sizes_to_offsets(np.bincount(self.term))

    def scores(self, top_terms: int) -> Iterator[pa.RecordBatch]:
        """Yield this shard's partial pairwise divergences and top terms for each source."""
        for source_id, source_name in enumerate(self.sources):
            source_rows = np.flatnonzero(self.source == source_id)
            parts = {
                "pair": self._pairs(source_id, source_rows),
                "term": self._terms(source_rows).slice(0, top_terms),
            }
            for part, items in parts.items():
                offsets = np.append(
                    np.arange(0, len(items), _SCORES_PER_ROW), len(items)
                )
                score_lists = to_list_array(offsets, items.to_struct_array())
                key_columns = [
                    pa.repeat(key, len(score_lists))
                    for key in (self.lang, source_name, part)
                ]
                yield pa.record_batch(
                    [*key_columns, score_lists], [*_GROUP_KEY, "part", "scores"]
                )

    def _pairs(self, source_id: int, source_rows: np.ndarray) -> pa.RecordBatch:
        """Compute this shard's partial divergence between one source and every other source.

        Sums by level as if no terms were shared, then corrects for the shared ones. The cost per
        pair of sources thus scales with their shared terms rather than the whole vocabulary.
        """
        term_ids = self.term[source_rows]
        p_unseen = self.unseen[source_id]
        n_sources = len(self.sources)
        q = self.level_probability
        q_unseen = self.unseen[self.level_source]
        missing_term_deltas = _chi_square(p_unseen, q) - _chi_square(p_unseen, q_unseen)
        divergences = self._against_unseen(
            source_id, n_lacking=len(self.vocabulary) - len(source_rows)
        )
        divergences += _sum_by_group(
            self.level_source, self.level_size * missing_term_deltas, n_sources
        )

        sources_per_term = self.term_offsets[term_ids + 1] - self.term_offsets[term_ids]
        matched_levels = self.levels_by_term[
            ranges(self.term_offsets[term_ids], sources_per_term)
        ]
        p = np.repeat(self.probability[source_rows], sources_per_term)
        corrections = (
            _chi_square(p, q[matched_levels])
            - _chi_square(p, q_unseen[matched_levels])
            - missing_term_deltas[matched_levels]
        )
        divergences += _sum_by_group(
            self.level_source[matched_levels], corrections, n_sources
        )
        pairs = pa.record_batch({"item": self.sources, "value": divergences})
        return pairs.filter(np.arange(n_sources) != source_id)

    def _against_unseen(self, source_id: int, n_lacking: int) -> np.ndarray:
        """Return a source's divergence from each source, as if those had none of the shard's terms."""
        divergences = n_lacking * _chi_square(self.unseen[source_id], self.unseen)
        levels = np.flatnonzero(self.level_source == source_id)
        for start in range(0, len(levels), _LEVEL_BATCH_SIZE):
            level_batch = levels[start : start + _LEVEL_BATCH_SIZE]
            level_scores = _chi_square(
                self.level_probability[level_batch, None], self.unseen
            )
            divergences += self.level_size[level_batch] @ level_scores
        return divergences

    def _terms(self, source_rows: np.ndarray) -> pa.RecordBatch:
        p = self.probability[source_rows]
        q = self.in_language[self.term[source_rows]]
        term_scores = {
            "item": self.vocabulary.take(self.term[source_rows]),
            "value": _chi_square(p, q),
        }
        overrepresented = pa.record_batch(term_scores).filter(p > q)
        return overrepresented.sort_by([("value", "descending"), ("item", "ascending")])


def _aggregate_scores(scores: DataFrame, top_terms: int) -> DataFrame:
    rank_window = Window.partitionBy(*_GROUP_KEY).orderBy(F.desc("value"), "item")
    columns = [
        *_GROUP_KEY,
        "part",
        "item",
        "value",
        F.row_number().over(rank_window).alias("rank"),
    ]
    pairs = scores.filter("part = 'pair'").groupBy(*_GROUP_KEY, "part", "item")
    # The rank filter lets each task shuffle only its top terms per source.
    terms = (
        scores.filter("part = 'term'")
        .select(*columns)
        .filter(F.col("rank") <= top_terms)
    )
    return pairs.agg(F.sum("value").alias("value")).select(*columns).union(terms)
