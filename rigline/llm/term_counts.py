"""Count terms with Arrow compute kernels and pack the counts into columnar blocks.

A count table has the columns :data:`TERM_KEY`, ``occurrences`` and ``documents``. A *block* is a
single row holding all counts for one language, source and shard, with space-delimited ``terms`` and
parallel lists of counts. This way each count costs a few bytes to shuffle rather than a full row.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh32_intdigest

from rigline.llm.arrays import run_offsets
from rigline.llm.batches import to_utf8_bytes, to_list_array

TERM_KEY = ("lang", "source", "term")
COUNT_COLUMNS = ("occurrences", "documents")

# Matches runs of non-letter ASCII characters.
_TERM_SEPARATOR_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def count_terms(docs: pa.RecordBatch) -> pa.Table:
    """Count terms in a batch of documents with non-null ``lang``, ``source`` and ``text``."""
    tokens = pc.split_pattern_regex(
        pc.ascii_lower(docs["text"]), _TERM_SEPARATOR_PATTERN
    )
    lang, source, term = map(
        pc.dictionary_encode, (docs["lang"], docs["source"], tokens.flatten())
    )
    occurrences = pa.table(
        {"row": pc.list_parent_indices(tokens), "term": term.indices}
    )
    per_doc_counts = occurrences.group_by(["row", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    encoded_columns = {
        "lang": lang.indices.take(per_doc_counts["row"]),
        "source": source.indices.take(per_doc_counts["row"]),
        "term": per_doc_counts["term"],
        "occurrences": per_doc_counts["count_all"],
        "documents": np.ones(len(per_doc_counts), np.int64),
    }
    counts = sum_counts(pa.table(encoded_columns), TERM_KEY)
    decoded_keys = [
        encoded.dictionary.take(counts[name])
        for name, encoded in zip(TERM_KEY, (lang, source, term))
    ]
    counts = pa.table(
        [*decoded_keys, *counts.select(COUNT_COLUMNS).columns],
        [*TERM_KEY, *COUNT_COLUMNS],
    )
    # Drop the empty terms produced by leading or trailing separators.
    return counts.filter(pc.not_equal(counts["term"], ""))


def sum_counts(counts: pa.Table, key_columns: Sequence[str]) -> pa.Table:
    """Group by ``key_columns`` and sum the :data:`COUNT_COLUMNS`."""
    sums = counts.group_by(key_columns, use_threads=False).aggregate(
        [(name, "sum") for name in COUNT_COLUMNS]
    )
    return sums.rename_columns({f"{name}_sum": name for name in COUNT_COLUMNS})


def merge_count_tables(
    tables: Iterable[pa.Table], most_rows: float = np.inf
) -> Iterator[pa.Table]:
    """Merge count tables, flushing the partial aggregate whenever it exceeds ``most_rows``."""
    pending = []
    for table in tables:
        pending.append(table)
        # Merging only when the row count has doubled keeps the work linear and memory bounded.
        if sum(map(len, pending[1:])) > len(pending[0]):
            pending = [sum_counts(pa.concat_tables(pending), TERM_KEY)]
        if len(pending[0]) > most_rows:
            yield pending.pop(0)
    if pending:
        yield sum_counts(pa.concat_tables(pending), TERM_KEY)


def assign_term_shards(terms: pa.ChunkedArray, shards: int) -> np.ndarray:
    """Assign each term to a shard using a hash that is stable across tasks."""
    encoded = terms.combine_chunks().dictionary_encode()
    distinct_terms = to_utf8_bytes(encoded.dictionary)
    hashes = np.fromiter(
        map(xxh32_intdigest, distinct_terms), np.int64, len(distinct_terms)
    )
    return (hashes % shards)[encoded.indices.to_numpy()]


def factorize_values(values: pa.ChunkedArray) -> np.ndarray:
    """Encode values as zero-based integer codes, in order of first appearance."""
    return values.combine_chunks().dictionary_encode().indices.to_numpy()


def encode_count_blocks(counts: pa.Table, shards: np.ndarray) -> pa.RecordBatch:
    """Pack a count table into blocks, given the shard of each row."""
    keys = [
        shards,
        factorize_values(counts["source"]),
        factorize_values(counts["lang"]),
    ]
    order = np.lexsort(keys)
    offsets = run_offsets(*(key[order] for key in keys))
    first_rows = order[offsets[:-1]]

    def take_column(name: str, indices: np.ndarray) -> pa.Array:
        return counts[name].take(indices).combine_chunks()

    return pa.record_batch(
        {
            "lang": take_column("lang", first_rows),
            "source": take_column("source", first_rows),
            "shard": shards[first_rows],
            "terms": pc.binary_join(
                to_list_array(offsets, take_column("term", order)), " "
            ),
            **{
                name: to_list_array(offsets, take_column(name, order))
                for name in COUNT_COLUMNS
            },
        }
    )


def from_blocks(blocks: pa.RecordBatch | pa.Table) -> pa.Table:
    """Unpack blocks into a count table; the inverse of :func:`encode_count_blocks`."""
    terms = pc.split_pattern(blocks["terms"], " ")
    block_indices = pc.list_parent_indices(terms)
    group_columns = [blocks[name].take(block_indices) for name in ("lang", "source")]
    list_columns = [terms, *(blocks[name] for name in COUNT_COLUMNS)]
    return pa.table(
        [*group_columns, *map(pc.list_flatten, list_columns)],
        [*TERM_KEY, *COUNT_COLUMNS],
    )
