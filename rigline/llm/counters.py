"""Aggregation of fixed-size counter arrays, either globally or grouped by name."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby, starmap
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rigline.llm.batches import Columns, to_utf8_bytes, map_partitions, split_batches

MAX_COUNTERS = 1 << 24

_SLICE_SIZE = 512
_SLICE_SCHEMA = "slice INT, counts BINARY"


class SparseVector(NamedTuple):
    """A sparse vector stored as ascending indices (``places``) and their ``values``."""

    places: np.ndarray
    values: np.ndarray


def aggregate_counters(
    df: DataFrame, update_func: Callable[[pa.RecordBatch, np.ndarray], None], size: int
) -> np.ndarray:
    """Aggregate ``size`` counters that ``update_func`` increments for each chunk of ``text`` rows.

    Each task computes partial counts, which are then summed by slice across the cluster. Only the
    totals are collected, so the data sent to the driver does not depend on the row count.
    """
    if size > MAX_COUNTERS:
        raise ValueError(
            f"{size} counters are more than the {MAX_COUNTERS} that a task may hold."
        )
    shape = (-(-size // _SLICE_SIZE), _SLICE_SIZE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(shape, np.int64)
        for chunk in split_batches(batches, "text"):
            update_func(chunk, counters.ravel()[:size])
        nonzero_ids = np.flatnonzero(counters.any(axis=1))
        yield [
            nonzero_ids,
            [_pack_counts(counters[slice_id]) for slice_id in nonzero_ids],
        ]

    def sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = defaultdict(int)
        for batch in batches:
            for slice_id, counts in zip(
                batch["slice"].to_numpy(), to_utf8_bytes(batch["counts"])
            ):
                sums[slice_id] += _unpack_counts(counts)
        yield [list(sums), [_pack_counts(counts) for counts in sums.values()]]

    partials_df = map_partitions(df, count_partition, _SLICE_SCHEMA)
    totals = np.zeros(shape, np.int64)
    for slice_id, counts in map_partitions(
        partials_df.repartition("slice"), sum_slices, _SLICE_SCHEMA
    ).collect():
        totals[slice_id] = _unpack_counts(counts)
    return totals.ravel()[:size]


def aggregate_counters_by_name(
    df: DataFrame, count_func: Callable[[pa.Array], np.ndarray]
) -> dict[str, SparseVector]:
    """Sum the counters ``count_func`` computes from ``text`` by ``name``, keeping positive totals.

    Tasks flush their counters on reaching :data:`MAX_COUNTERS`, which supports high cardinality.
    Each name's counters are summed by slice across the cluster, which handles skewed names.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partials = defaultdict(int)
        for chunk in split_batches(batches, "text"):
            for name in chunk["name"].unique().to_pylist():
                partials[name] += count_func(
                    chunk["text"].filter(pc.equal(chunk["name"], name))
                )
                if len(partials) * len(partials[name]) >= MAX_COUNTERS:
                    yield from starmap(_pack_nonzero_slices, partials.items())
                    partials.clear()
        yield from starmap(_pack_nonzero_slices, partials.items())

    partials_df = map_partitions(df, count_partition, f"name STRING, {_SLICE_SCHEMA}")
    sorted_df = partials_df.repartition("name", "slice").sortWithinPartitions("name")
    schema = "name STRING, place INT, total BIGINT"
    totals = (
        map_partitions(sorted_df, _sum_slices_by_name, schema)
        .toArrow()
        .sort_by("place")
    )
    aggregations = [("place", "list"), ("total", "list")]
    grouped = totals.group_by("name", use_threads=False).aggregate(aggregations)
    return {
        name.as_py(): SparseVector(indices.values.to_numpy(), values.values.to_numpy())
        for name, indices, values in zip(
            grouped["name"], grouped["place_list"], grouped["total_list"]
        )
    }


def _pack_nonzero_slices(name: str, counters: np.ndarray) -> Columns:
    slices = np.pad(counters, (0, -len(counters) % _SLICE_SIZE)).reshape(
        -1, _SLICE_SIZE
    )
    nonzero_ids = np.flatnonzero(slices.any(axis=1))
    return [
        [name] * len(nonzero_ids),
        nonzero_ids,
        [_pack_counts(slices[slice_id]) for slice_id in nonzero_ids],
    ]


def _sum_slices_by_name(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    slices = (
        row for chunk in split_batches(batches, "counts") for row in chunk.to_pylist()
    )
    for name, group in groupby(slices, itemgetter("name")):
        sums = defaultdict(int)
        for row in group:
            sums[row["slice"]] += _unpack_counts(row["counts"])
        indices = np.add.outer(_SLICE_SIZE * np.array([*sums]), np.arange(_SLICE_SIZE))
        totals = np.array([*sums.values()])
        yield [
            pa.repeat(name, np.count_nonzero(totals)),
            indices[totals > 0],
            totals[totals > 0],
        ]


def _pack_counts(counts: np.ndarray) -> bytes:
    """Serialize a slice using the smallest integer dtype that fits its counts."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def _unpack_counts(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // _SLICE_SIZE}").astype(np.int64)
