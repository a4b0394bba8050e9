"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Each document's reference is the corpus preceding it, split into blocks with a fixed word count. An
index finds the candidate blocks that could yield a long match, and only those are joined to the
document for parsing.

The index keys each sliding window of words by an anchor (its minimizer): the minimum fingerprint of
the shorter n-grams it contains, so identical windows share an anchor. Consecutive windows with the
same anchor form a segment, and each distinct segment is indexed once, at its first occurrence. A
document's candidates are

- the first occurrence of each segment that it duplicates;
- for a segment that first occurs in the document, the earlier index entries with the same anchor;
- or, if that anchor is a hot key, the first occurrence of each individual window instead.

This bounds the number of blocks per window regardless of how often a passage occurs. Fingerprints
only select candidates; parsing compares the actual words. All lookups are aggregations and joins
that can be split on a hot key, and the three joins against the texts reuse a single shuffle.
"""

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions.columns import integer_divide
from rigline.llm.arrays import sizes_to_segment_ids, ranges, run_offsets
from rigline.llm.batches import Columns, to_utf8_bytes, map_chunks
from rigline.llm.columns import sanitize_text
from rigline.llm.lempel_ziv import find_duplicate_spans
from rigline.llm.words import Words, reduce_sliding_windows
from rigline.operators.keyed import attach, disable_broadcast
from rigline.operators.rows import union_by_name
from rigline.sources.scratch import stage, stage_with_cleanup

_SEGMENT_KEY = ["anchor", "fingerprint"]
_SEGMENT_SCHEMA = "anchor BIGINT, fingerprint BIGINT, doc_id BIGINT, start INT, end INT"
_BLOCK_SCHEMA = "source_id BIGINT, variant BIGINT, block BIGINT, words BINARY"
_PARSED_SCHEMA = """doc_id BIGINT, n_words BIGINT, n_removed BIGINT,
    spans ARRAY<STRUCT<start: INT, end: INT>>, kept_text STRING"""


def remove_duplicate_spans(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 12,
    block_words: int = 64,
    crowded_above: int = 4,
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in a document with a lower id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as half-open ranges of
    word indices, and ``kept_text``: the remaining words joined by single spaces. Spans are matched
    against the original input. Duplicates within a document, or between rows with the same id, are
    kept. Rows with a null id never match other rows. The last three arguments tune the index and
    do not affect the result.

    Null text is treated as empty, and long texts are never truncated. Other columns are ignored
    regardless of their names, and empty input produces an empty result.
    """
    if min_words < 2 or min(anchor_words, block_words, crowded_above) < 1:
        raise ValueError(
            "min_words must be at least 2, and the other settings positive."
        )
    layout = _Layout(min_words, min(anchor_words, min_words), block_words)
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))

    candidates = _find_candidate_blocks(texts, layout, crowded_above)
    block_requests = candidates.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("block")
    )
    blocks = map_chunks(
        _join_item_lists(texts, block_requests), layout.blocks, _BLOCK_SCHEMA
    )
    references = (
        attach(candidates.distinct(), blocks, ["source_id", "block"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct(*blocks.columns))))
    )
    return map_chunks(
        _join_item_lists(texts, references, "left"), layout.parse, _PARSED_SCHEMA
    )


def _join_item_lists(
    texts: DataFrame, item_lists: DataFrame, how: str = "inner"
) -> DataFrame:
    return attach(
        texts, disable_broadcast(item_lists.toDF("doc_id", "items")), ["doc_id"], how
    )


def _find_candidate_blocks(
    texts: DataFrame, layout: "_Layout", crowded_above: int
) -> DataFrame:
    """Return every ``source_id`` and ``block`` that each ``doc_id`` must be parsed against."""
    segments = stage_with_cleanup(
        texts.sparkSession, lambda: _find_shared_segments(texts, layout)
    )
    index_entries = stage(_find_first_occurrences(segments))
    anchor_counts = (
        index_entries.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    )
    colliding_entries = stage(attach(index_entries, anchor_counts, ["anchor"]))

    earlier_sources = F.collect_list("source").over(
        Window.partitionBy("anchor").orderBy("source")
    )
    rare_anchor_sources = colliding_entries.filter(F.col("n") <= crowded_above).select(
        "source.doc_id", earlier_sources.alias("earlier")
    )
    hot_anchor_segments = (
        colliding_entries.filter(F.col("n") > crowded_above)
        .groupBy("source.doc_id")
        .agg(F.collect_list(F.struct("anchor", "source.start", "source.end")))
    )
    windows = map_chunks(
        _join_item_lists(texts, hot_anchor_segments),
        layout.single_windows,
        _SEGMENT_SCHEMA,
    )
    match_dfs = [
        rare_anchor_sources.select("doc_id", F.explode("earlier").alias("source")),
        attach(segments, index_entries, _SEGMENT_KEY),
        attach(windows, _find_first_occurrences(windows), _SEGMENT_KEY),
    ]
    return union_by_name(_find_earlier_blocks(df, layout.block) for df in match_dfs)


def _find_earlier_blocks(matches: DataFrame, block_words: int) -> DataFrame:
    """Return the blocks covering each ``source`` span that comes from an earlier document."""
    start = F.col("source.start")
    last = F.col("source.end") - 1
    block = F.explode(
        F.sequence(
            integer_divide(start, block_words), integer_divide(last, block_words)
        )
    )
    return (
        matches.filter("source.doc_id < doc_id")
        .select(
            "doc_id", F.col("source.doc_id").alias("source_id"), block.alias("block")
        )
        .distinct()
    )


def _find_shared_segments(texts: DataFrame, layout: "_Layout") -> DataFrame:
    """Return segments with a non-unique anchor; only these can contain duplicate windows."""
    segments = stage(
        map_chunks(texts.filter("doc_id IS NOT NULL"), layout.segments, _SEGMENT_SCHEMA)
    )
    shared_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return attach(segments, shared_anchors, ["anchor"], "left_semi")


def _find_first_occurrences(segments: DataFrame) -> DataFrame:
    location = F.struct("doc_id", "start", "end")
    return segments.groupBy(_SEGMENT_KEY).agg(F.min(location).alias("source"))


@dataclass(frozen=True)
class _Layout:
    """Batch transforms parameterised by the window, anchor and block sizes, in words."""

    window: int
    anchor: int
    block: int

    def segments(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        starts, counts = words.windows(self.window)
        if not len(starts):
            return []
        fingerprints = words.fingerprints()
        row_indices = sizes_to_segment_ids(counts)
        ngram_hashes = reduce_sliding_windows(fingerprints, self.anchor)
        anchors = reduce_sliding_windows(
            ngram_hashes, self.window - self.anchor + 1, np.minimum
        )[starts]
        # Cap the segment length. Only periodic text has the same anchor for longer than a window.
        first_windows = np.flatnonzero(
            ranges(0, np.diff(run_offsets(row_indices, anchors))) % self.window == 0
        )
        segment_hashes = np.add.reduceat(
            reduce_sliding_windows(fingerprints, self.window)[starts], first_windows
        )
        start = starts[first_windows] - words.offsets[row_indices[first_windows]]
        end = start + np.diff(first_windows, append=len(starts)) + self.window - 1
        doc_ids = batch["doc_id"].take(row_indices[first_windows])
        return [
            anchors[first_windows].view(np.int64),
            segment_hashes.view(np.int64),
            doc_ids,
            start,
            end,
        ]

    def single_windows(self, batch: pa.RecordBatch) -> Columns:
        words = Words.of(batch["text"])
        segments = batch["items"]
        anchor, segment_start, segment_end = (
            values.to_numpy() for values in segments.flatten().flatten()
        )
        row_indices = sizes_to_segment_ids(segments.value_lengths().to_numpy())
        # Clip to the text length: a row also receives the segments of longer texts with its id.
        counts = np.maximum(
            np.minimum(segment_end, words.sizes[row_indices])
            - segment_start
            - self.window
            + 1,
            0,
        )
        row_indices = np.repeat(row_indices, counts)
        start = ranges(segment_start, counts)
        window_hashes = reduce_sliding_windows(words.fingerprints(), self.window)[
            words.offsets[row_indices] + start
        ]
        locations = [batch["doc_id"].take(row_indices), start, start + self.window]
        return [np.repeat(anchor, counts), window_hashes.view(np.int64), *locations]

    def blocks(self, batch: pa.RecordBatch) -> Columns:
        blocks = []
        for doc_id, text, block_indices in _iter_documents(batch):
            # The variant distinguishes blocks from different texts that share an id.
            words, variant = text.split(), crc32(text)
            for block_index in block_indices:
                block = words[block_index * self.block : (block_index + 1) * self.block]
                blocks.append((doc_id, variant, block_index, b" ".join(block)))
        return list(zip(*blocks))

    def parse(self, batch: pa.RecordBatch) -> Columns:
        rows = []
        for doc_id, text, blocks in _iter_documents(batch):
            words = text.split()
            spans = find_duplicate_spans(
                words, _build_reference_words(blocks or []), self.window
            )
            kept_words, prev_end = [], 0
            for start, end in [*spans, (len(words), None)]:
                kept_words += words[prev_end:start]
                prev_end = end
            rows.append(
                (
                    doc_id,
                    len(words),
                    len(words) - len(kept_words),
                    spans,
                    b" ".join(kept_words),
                )
            )
        return list(zip(*rows))


def _iter_documents(batch: pa.RecordBatch) -> zip:
    return zip(
        batch["doc_id"].to_pylist(),
        to_utf8_bytes(batch["text"]),
        batch["items"].to_pylist(),
    )


def _build_reference_words(blocks: list[dict]) -> list[bytes | None]:
    """Concatenate the words of sorted blocks, inserting ``None`` before each contiguous run."""
    words, expected_key = [], None
    for block in blocks:
        if (block["source_id"], block["variant"], block["block"]) != expected_key:
            words.append(None)
        words += block["words"].split()
        expected_key = block["source_id"], block["variant"], block["block"] + 1
    return words
