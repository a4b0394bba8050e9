"""Detect benchmark passages in documents to keep test data out of the training set.

The benchmark's word n-grams are indexed in Wu-Manber tables over its own vocabulary and broadcast.
Documents are searched map-side and never shuffled. A benchmark that is too large for one index is
split into blocks of bounded size, each of which requires a pass over the documents.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rigline.functions.columns import integer_divide
from rigline.llm.arrays import (
    is_run_start,
    sizes_to_offsets,
    sizes_to_segment_ids,
    ranges,
    run_offsets,
)
from rigline.llm.batches import (
    Columns,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_partitions,
    split_batches,
)
from rigline.llm.columns import wrap_documents_with_key, let, row_key, sanitize_text
from rigline.llm.words import Words
from rigline.llm.wu_manber import PatternSet
from rigline.operators import ordered
from rigline.operators.keyed import attach
from rigline.operators.rows import union_by_name
from rigline.sources.scratch import stage

BLOCK_BYTES = 8 << 20

# Maximum number of item ids per output batch, which may be exceeded by the ids of one row.
_ITEMS_AT_ONCE = 1 << 19

_MATCH_SCHEMA = "n_words BIGINT, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, item_ids ARRAY<STRING>"

# Byte lookup tables that replace non-alphanumeric ASCII with a space, then lowercase A-Z.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_LOWERCASE_TABLE = np.frombuffer(_WORD_BYTES.lower(), np.uint8)
_EMPTY_ARRAY = np.empty(0, np.int32)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with its overlap with the ``text`` of each benchmark ``item_id``.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the whole item if it is shorter. ``n_words``
    is the document's word count and ``n_hit`` the number of words covered by a matching window.
    ``spans`` gives their zero-based, end-exclusive word ranges, merging overlapping or adjacent
    matches. ``item_ids`` are the distinct ids of the matched items, as sorted strings.

    Null and empty texts have no words, and a null item id becomes the empty string. A window shared
    by several items matches all of them. Duplicate documents each get a row, and duplicate items
    count once. Texts are never truncated, and other columns are ignored regardless of name. Empty
    ``docs`` yields no rows, and an empty benchmark yields no matches. A block holds at most
    ``block_bytes`` of items plus one more item; the block size does not affect the result.
    """
    matches = _find_benchmark_matches(docs, benchmark, window_words, block_bytes)
    n_hit = F.expr(
        "aggregate(spans, 0L, (words, span) -> words + span.end - span.start) AS n_hit"
    )
    return matches.select("row.doc_id", "n_words", n_hit, "spans", "item_ids")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows with no :func:`find_contamination` match, preserving all columns."""
    contaminated = _find_benchmark_matches(
        docs, benchmark, window_words, block_bytes
    ).filter("size(spans) > 0")
    contaminated_keys = stage(contaminated.select("row").distinct())
    return attach(
        wrap_documents_with_key(docs, row_key()),
        contaminated_keys,
        ["row"],
        "left_anti",
    ).select("document.*")


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    if window_words < 1 or block_bytes < 1:
        raise ValueError("window_words and block_bytes must be positive.")
    texts = docs.select(row_key(), sanitize_text().alias("text"))
    schema = StructType([texts.schema["row"], *StructType.fromDDL(_MATCH_SCHEMA)])

    def match_block(block: pa.Table) -> DataFrame:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            BenchmarkIndex(block, window_words)
        )

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in split_batches(batches, "text"):
                yield from broadcast_index.value.find(batch)

        return map_partitions(texts, search_partition, schema)

    block_results = map(match_block, _blocks(benchmark, block_bytes))
    matches = next(block_results)
    extra_matches = [stage(df.filter("size(spans) > 0")) for df in block_results]
    return (
        _merge_block_hits(matches, union_by_name(extra_matches))
        if extra_matches
        else matches
    )


class BenchmarkIndex:
    """Search index over the windows of benchmark items, with one pattern set per window length.

    Separating the lengths stops one very short item from reducing the Wu-Manber shift distance for
    all the others. Window ids are assigned consecutively across the pattern sets.
    """

    def __init__(self, items: pa.Table, window_words: int):
        items = items.sort_by("item_id")
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        words = _words(items["text"].combine_chunks())
        self._vocabulary = words.vocabulary
        self._tables: list[tuple[PatternSet, int]] = []
        window_ids = [_EMPTY_ARRAY]
        item_indices = [_EMPTY_ARRAY]
        n_windows = 0
        lengths = np.minimum(words.sizes, window_words)
        for length in np.unique(lengths[lengths > 0]).tolist():
            window_counts = np.where(lengths == length, words.sizes - length + 1, 0)
            patterns = PatternSet(
                words.codes, ranges(words.offsets[:-1], window_counts), length
            )
            self._tables.append((patterns, n_windows))
            window_ids.append(n_windows + patterns.numbers)
            item_indices.append(
                encoded_ids.indices.to_numpy()[sizes_to_segment_ids(window_counts)]
            )
            n_windows += len(patterns)
        window_ids, item_indices = _distinct_pairs(
            np.concatenate(window_ids), np.concatenate(item_indices)
        )
        self._owners = _WindowItemIndex(
            _offsets(window_ids, n_windows), item_indices, encoded_ids.dictionary
        )

    def find(self, docs: pa.RecordBatch) -> Iterator[Columns]:
        """Yield batches of each ``row`` with the word count, spans and item ids for its ``text``."""
        words = _words(docs["text"])
        benchmark_codes = pc.index_in(words.vocabulary, self._vocabulary).fill_null(
            len(self._vocabulary)
        )
        symbols = benchmark_codes.to_numpy()[words.codes]
        coverage_deltas = np.zeros(len(symbols) + 1, np.int64)
        rows, window_ids = [_EMPTY_ARRAY], [_EMPTY_ARRAY]
        for patterns, window_offset in self._tables:
            starts, pattern_ids = patterns.search(symbols)
            row_indices = np.searchsorted(words.offsets, starts, "right") - 1
            is_within_doc = starts + patterns.length <= words.offsets[row_indices + 1]
            np.add.at(coverage_deltas, starts[is_within_doc], 1)
            np.add.at(coverage_deltas, starts[is_within_doc] + patterns.length, -1)
            rows.append(row_indices[is_within_doc])
            window_ids.append(window_offset + pattern_ids[is_within_doc])
        spans = _hits_to_spans(
            np.flatnonzero(np.cumsum(coverage_deltas)), words.offsets
        )
        item_batches = self._owners.by_row(
            np.concatenate(rows), np.concatenate(window_ids), len(docs)
        )
        for row_slice, item_ids in item_batches:
            yield [
                docs["row"][row_slice],
                words.sizes[row_slice],
                spans[row_slice],
                item_ids,
            ]


class _WindowItemIndex:
    """Inverted index from windows to items, with identical posting lists deduplicated.

    When a document quotes a passage shared by many items, such as a task instruction, the lookup
    therefore takes one step per item rather than one per (item, window) pair.
    """

    def __init__(
        self, offsets: np.ndarray, item_indices: np.ndarray, item_ids: pa.Array
    ):
        posting_lists = to_binary_array(
            offsets * item_indices.itemsize, item_indices
        ).dictionary_encode()
        data, list_offsets = flatten_bytes(posting_lists.dictionary)
        self._list_of_window = posting_lists.indices.to_numpy()
        self._item_ids = item_ids
        self._items = data.view(item_indices.dtype)
        self._offsets = list_offsets // item_indices.itemsize

    def by_row(
        self, rows: np.ndarray, window_ids: np.ndarray, n_rows: int
    ) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield slices covering all rows, with the sorted ids of the items each row matches."""
        rows, list_ids = _distinct_pairs(rows, self._list_of_window[window_ids])
        sizes = self._offsets[list_ids + 1] - self._offsets[list_ids]
        row_offsets = _offsets(rows, n_rows)
        batch_ids = sizes_to_offsets(sizes)[row_offsets[:-1]] // _ITEMS_AT_ONCE
        for start, end in pairwise(run_offsets(batch_ids).tolist()):
            batch_slice = slice(row_offsets[start], row_offsets[end])
            item_indices = self._items[
                ranges(self._offsets[list_ids[batch_slice]], sizes[batch_slice])
            ]
            batch_rows, item_indices = _distinct_pairs(
                np.repeat(rows[batch_slice] - start, sizes[batch_slice]), item_indices
            )
            item_ids = to_list_array(
                _offsets(batch_rows, end - start), self._item_ids.take(item_indices)
            )
            yield slice(start, end), item_ids


def _words(texts: pa.Array) -> Words:
    data, offsets = flatten_bytes(texts)
    return Words.of(
        to_binary_array(offsets, _LOWERCASE_TABLE[data]).view(pa.large_string())
    )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs in ascending order. Both values must be below 2³¹."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[is_run_start(pairs)]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _offsets(group_ids: np.ndarray, n_groups: int) -> np.ndarray:
    return sizes_to_offsets(np.bincount(group_ids, minlength=n_groups))


def _hits_to_spans(positions: np.ndarray, text_offsets: np.ndarray) -> pa.ListArray:
    """Group the ascending match ``positions`` into contiguous spans for each text."""
    rows = np.searchsorted(text_offsets, positions, "right") - 1
    run_starts = np.flatnonzero(
        is_run_start(rows, positions - np.arange(len(positions)))
    )
    starts = positions[run_starts] - text_offsets[rows[run_starts]]
    ends = starts + np.diff(run_starts, append=len(positions))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return to_list_array(_offsets(rows[run_starts], len(text_offsets) - 1), spans)


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield one or more blocks of items, split by cumulative size at multiples of ``block_bytes``."""
    items = benchmark.select(
        *(sanitize_text(name).alias(name) for name in ("item_id", "text"))
    )
    item_bytes = (F.octet_length("item_id") + F.octet_length("text") + 1).cast("bigint")
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= block_bytes:
        yield items.toArrow()
        return
    partitioned, series = ordered.range_partition_series(
        items.distinct(), [], ["item_id", F.sha2("text", 256)]
    )
    with_offsets = ordered.add_running_aggregates(
        partitioned,
        series,
        {"before": ordered.total(item_bytes)},
        include_current=False,
    )
    with_block_ids = stage(
        with_offsets.withColumn("block", integer_divide(F.col("before"), block_bytes)),
        "block",
    )
    for [block_id] in with_block_ids.select("block").distinct().toLocalIterator():
        yield with_block_ids.filter(F.col("block") == block_id).select(
            *items.columns
        ).toArrow()


def _merge_block_hits(matches: DataFrame, extra_matches: DataFrame) -> DataFrame:
    """Merge each row's spans and item ids with its matches from the other blocks."""
    extra_by_row = extra_matches.groupBy("row").agg(
        F.flatten(F.collect_set("spans")).alias("more_spans"),
        F.flatten(F.collect_set("item_ids")).alias("more_ids"),
    )
    spans = _merge_spans(F.concat("spans", "more_spans"))
    item_ids = F.sort_array(F.array_union("item_ids", "more_ids"))
    merged_columns = {
        "spans": F.coalesce(spans, "spans"),
        "item_ids": F.coalesce(item_ids, "item_ids"),
    }
    return attach(matches, extra_by_row, ["row"], "left").withColumns(merged_columns)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def merge_sorted_bounds(sorted_bounds: Column) -> Column:
        # With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
        starts = sorted_bounds["starts"]
        ends = sorted_bounds["ends"]
        return F.zip_with(
            F.filter(
                starts,
                lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True)),
            ),
            F.filter(
                ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
            ),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    bounds = [
        F.sort_array(spans[bound]).alias(f"{bound}s") for bound in ("start", "end")
    ]
    return let(F.struct(*bounds), merge_sorted_bounds)
