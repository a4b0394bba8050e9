"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, and sorting assigns equal blocks the same integer content id
(the ``name`` column). Adjacent ids are paired and assigned new ids in the same way until one is
left per text. Blocks and pairs are compared by content, so different texts never collide.

The texts are read once and shuffled once. Each subsequent level processes half as many integers.
"""

from functools import partial, reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions.columns import integer_divide
from rigline.llm.batches import Columns, to_utf8_bytes, map_partitions
from rigline.llm.columns import (
    ROW_KEY_TYPE,
    WHITE_SPACE,
    explode_copies,
    row_key,
    select_documents,
    sanitize_text,
)
from rigline.operators.keyed import attach
from rigline.sources.scratch import stage, stage_with_cleanup

BLOCK_BYTES = 4096

# The sort is split into this many independent runs, each with room for 2**39 content ids.
_NUM_SORT_RUNS = 1 << 24

_BLOCK_SCHEMA = f"""row {ROW_KEY_TYPE}, position INT, n_names INT, block BINARY, first_row {ROW_KEY_TYPE},
    first_position INT, length INT, digest BINARY"""


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents whose texts are identical after removing all whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and the ``text_sha256`` of the text
    without whitespace, which is not used for grouping. Each group keeps the longest original text,
    breaking ties by smallest id, nulls last. Null, empty and blank texts form one group. Duplicate
    rows all count towards ``group_size``, and at most one of them is ``kept``. Texts are never
    truncated, other columns are ignored regardless of name, and empty input yields an empty
    result.
    """
    return explode_copies(_group_duplicates(docs, block_bytes)).select(
        "row.doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        ((F.col("row") == F.col("keeper")) & (F.col("copy") == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, preserving all columns."""
    canonical_rows = _group_duplicates(docs, block_bytes).filter(
        F.col("row") == F.col("keeper")
    )
    return select_documents(docs, canonical_rows)


def _group_duplicates(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each distinct row with its duplicate group's size and canonical row (``keeper``)."""
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive.")
    content_ids = stage_with_cleanup(
        docs.sparkSession, lambda: _compute_content_ids(docs, block_bytes)
    )
    sort_key = F.struct(-F.col("length"), F.col("row.doc_id").isNull(), "row")
    groups = content_ids.groupBy("level", "name").agg(
        F.sum("copies").alias("group_size"), F.min_by("row", sort_key).alias("keeper")
    )
    return attach(content_ids, groups, ["level", "name"])


def _compute_content_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each distinct row with its final content id (``name``) and the ``level`` that assigned it."""
    texts = docs.select(
        row_key(),
        sanitize_text().alias("text"),
        F.length(sanitize_text()).alias("length"),
    )
    split_texts = partial(_split_into_blocks, block_bytes=block_bytes)
    blocks = stage(
        _assign_block_ids(
            map_partitions(texts, partial(map, split_texts), _BLOCK_SCHEMA)
        )
    )
    max_blocks = blocks.agg(F.max("n_names")).first()[0] or 1

    levels = [_resolve_block_pointers(blocks)]
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(stage(_merge_id_pairs(levels[-1].filter("n_names > 1"))))
    final_ids = [
        level_ids.filter("n_names = 1").select(
            "row", F.lit(level).alias("level"), "name"
        )
        for level, level_ids in enumerate(levels)
    ]
    doc_metadata = blocks.filter("position = 0").select("row", "length", "digest")
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        final_ids,
        doc_metadata,
    )
    return combined.groupBy("row").agg(
        F.count("digest").alias("copies"),
        *(
            F.max(col_name).alias(col_name)
            for col_name in ("level", "name", "length", "digest")
        ),
    )


def _split_into_blocks(batch: pa.RecordBatch, block_bytes: int) -> Columns:
    """Return one row per block. Repeats within the batch only point to their first occurrence."""
    first_occurrences: dict[bytes, tuple[int, int]] = {}
    blocks = []
    for row_index, raw_text in enumerate(to_utf8_bytes(batch["text"])):
        text = raw_text.translate(None, WHITE_SPACE)
        starts = range(0, len(text) or 1, block_bytes)
        for position, start in enumerate(starts):
            block = text[start : start + block_bytes]
            first_occurrence = first_occurrences.setdefault(
                block, (row_index, position)
            )
            content = block if first_occurrence == (row_index, position) else None
            digest = None if position else sha256(text).digest()
            blocks.append(
                (row_index, position, len(starts), content, *first_occurrence, digest)
            )
    (
        row_indices,
        positions,
        block_counts,
        contents,
        first_row_indices,
        first_positions,
        digests,
    ) = zip(*blocks)
    rows = batch["row"].take(list(row_indices))
    first_rows = batch["row"].take(list(first_row_indices))
    lengths = batch["length"].take(list(row_indices))
    return [
        rows,
        positions,
        block_counts,
        contents,
        first_rows,
        first_positions,
        lengths,
        digests,
    ]


def _content_id_by_sort(partition_hash: Column, *content_columns: str) -> Column:
    """Return a unique integer id per distinct content. Equal content must share a ``partition_hash``."""
    run_id = F.pmod(partition_hash, F.lit(_NUM_SORT_RUNS))
    window = Window.partitionBy(run_id).orderBy(*map(F.asc_nulls_last, content_columns))
    return F.dense_rank().over(window).cast("long") * _NUM_SORT_RUNS + run_id


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Replace each block with its content id. Pointer rows are partitioned evenly and get a null id."""
    has_content = F.col("block").isNotNull()
    partition_hash = F.when(has_content, F.xxhash64("block")).otherwise(
        F.xxhash64("row", "position")
    )
    block_id = F.when(has_content, _content_id_by_sort(partition_hash, "block"))
    return blocks.withColumn("name", block_id).drop("block")


def _resolve_block_pointers(blocks: DataFrame) -> DataFrame:
    """Resolve each pointer to the content id of the block it references."""
    block_ids = blocks.filter("name IS NOT NULL").select(
        "row", "position", "n_names", "name"
    )
    targets = (
        block_ids.drop("n_names").toDF("first_row", "first_position", "name").distinct()
    )
    pointers = blocks.filter("name IS NULL").drop("name")
    resolved = pointers.join(targets, ["first_row", "first_position"])
    return block_ids.union(resolved.select(block_ids.columns))


def _merge_id_pairs(content_ids: DataFrame) -> DataFrame:
    """Halve each text's id sequence by merging adjacent pairs. A leftover id is paired with null."""
    is_left = F.col("position") % 2 == 0
    pairs = content_ids.groupBy(
        "row",
        integer_divide(F.col("position"), 2).alias("position"),
        integer_divide(F.col("n_names") + 1, 2).alias("n_names"),
    ).agg(
        F.max(F.when(is_left, F.col("name"))).alias("left"),
        F.max(F.when(~is_left, F.col("name"))).alias("right"),
    )
    pair_id = _content_id_by_sort(F.xxhash64("left", "right"), "left", "right")
    pair_lookup = pairs.select("left", "right").distinct().withColumn("name", pair_id)
    return attach(pairs, pair_lookup, ["left", "right"]).drop("left", "right")
