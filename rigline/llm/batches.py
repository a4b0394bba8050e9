"""Running NumPy code over a DataFrame in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rigline.functions.columns import column
from rigline.llm.arrays import is_run_start, sizes_to_offsets, run_offsets
from rigline.llm.columns import exclude_shadowed_columns

# Working arrays take some thirty times the size of their text, so this bounds a task's memory.
CHUNK_BYTES = 2 << 20

Columns = Sequence[pa.Array | np.ndarray | Sequence]


def split_batches(
    batches: Iterable[pa.RecordBatch], sized_by: str
) -> Iterator[pa.RecordBatch]:
    """The same rows, in pieces with about :data:`PIECE_BYTES` in one column, plus one row."""
    for batch in batches:
        piece_of_row = (
            sizes_to_offsets(_byte_lengths(batch[sized_by]))[:-1] // CHUNK_BYTES
        )
        for start, end in pairwise(run_offsets(piece_of_row)):
            yield batch.slice(start, end - start)


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields plain columns in the order of ``schema``."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(fields)

    def as_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            if columns:
                typed = zip(columns, arrow_schema.types, strict=True)
                yield pa.record_batch(
                    [_to_arrow(*pair) for pair in typed], schema=arrow_schema
                )

    return rows.mapInArrow(as_batches, fields)


def map_chunks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: StructType | str,
    sized_by: str = "text",
) -> DataFrame:
    """The rows that ``compute`` makes of each of the :func:`pieces`."""
    return map_partitions(
        rows, lambda batches: map(compute, split_batches(batches, sized_by)), schema
    )


def map_values(
    rows: DataFrame,
    value: Column,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
) -> DataFrame:
    """The columns in ``keep``, followed by those that ``compute`` makes of each row's value."""
    results = StructType.fromDDL(schema)
    kept = [column(name) for name in exclude_shadowed_columns(keep, results.names)]
    carried = [each.alias(f"kept_{place}") for place, each in enumerate(kept)]
    return map_chunks(
        rows.select(*carried, value.alias("value")),
        lambda piece: [*piece.columns[:-1], *compute(piece["value"])],
        StructType([*rows.select(*kept).schema, *results]),
        sized_by="value",
    )


def map_groups(
    rows: DataFrame,
    key: Sequence[str],
    compute: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
    sized_by: str,
) -> DataFrame:
    """Shuffle rows by a key of non-null integers, and compute on many whole groups at a time.

    ``compute`` also gets each row's group number. Groups must be of bounded size. Unlike
    ``applyInArrow``, this costs no Python call per group, which matters when most are tiny.
    """

    def numbered(batch: pa.RecordBatch) -> np.ndarray:
        return np.cumsum(is_run_start(*(batch[name].to_numpy() for name in key))) - 1

    def over_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        last_group = None
        for piece in split_batches(batches, sized_by):
            waiting = (
                piece if last_group is None else pa.concat_batches([last_group, piece])
            )
            groups = numbered(waiting)
            complete = np.searchsorted(groups, groups[-1])
            if complete:
                yield compute(waiting.slice(0, complete), groups[:complete])
            last_group = waiting.slice(complete)
        if last_group is not None:
            yield compute(last_group, numbered(last_group))

    return map_partitions(
        rows.repartition(*key).sortWithinPartitions(*key), over_groups, schema
    )


def to_list_array(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Ragged values as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_bytes(values: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of each string, as Python objects."""
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings laid end to end, and their offsets."""
    binary = values.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray | bytes) -> pa.Array:
    """The inverse of :func:`flat_bytes`, which copies no data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _byte_lengths(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
    return pc.binary_length(values).fill_null(0).to_numpy()


def _to_arrow(values: pa.Array | np.ndarray | Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
