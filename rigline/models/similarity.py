"""Linear-time approximate nearest neighbours using rotated Z-order curves (Zhang et al., 2012).

Nearby rows are usually close on a Z-order curve, and each curve is randomly rotated so that pairs
missed by one are found by another. Spark ranks the rows along each curve, and every row is compared
with the candidates in its block and the two adjacent blocks. In a long run of rows with the same
owner, only those near the ends are candidates, so the search reaches other owners. Blocks are
derived from the ranks alone, so results do not depend on how the rows are partitioned.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rigline.functions.columns import integer_divide
from rigline.operators.keyed import attach
from rigline.operators.ordered import (
    range_partition_series,
    series_by_line,
    gapless_index,
    add_running_aggregates,
    total,
)
from rigline.sources.scratch import stage

NUM_CURVES = 5
BLOCK_ROWS = 256
# Number of rows at each end of a single-owner run that remain candidates.
OVERLAP_ROWS = 24

_QUANTIZATION_BITS = 24
_CURVE_KEY = ("kind", "curve")
_NEIGHBOUR_SCHEMA = "id BIGINT, neighbour BIGINT, distance DOUBLE"


def find_nearest_neighbours(df: DataFrame, count: int) -> DataFrame:
    """Find each ``id``'s ``count`` nearest rows with the same ``kind`` and a different ``owner``.

    The result has ``id``, a 1-based ``rank``, ``neighbour`` and the exact Euclidean ``distance``
    between their ``vector`` columns. The search is approximate and occasionally returns a slightly
    farther row, but it returns fewer than ``count`` neighbours only if no more exist.
    """
    # At most 2 * overlap consecutive candidates share an owner, so a block has enough from others.
    overlap = max(OVERLAP_ROWS, count)
    block_rows = max(BLOCK_ROWS, (2 * overlap + 1) * count)
    assigned_df = _assign_blocks(_rank_along_curves(df), overlap, block_rows)

    nearby_blocks = F.explode(F.sequence(F.col("block") - 1, F.col("block") + 1))
    candidates_df = _collect_blocks(
        assigned_df.where("is_candidate").withColumn("block", nearby_blocks), "other_"
    )
    queries_df = _collect_blocks(
        assigned_df, "", integer_divide(F.col("rank"), block_rows)
    )
    blocks_df = attach(queries_df, candidates_df, [*_CURVE_KEY, "block"])
    neighbours_df = blocks_df.mapInPandas(
        partial(_search_blocks, count), _NEIGHBOUR_SCHEMA
    )
    nearest = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "neighbour"))), 1, count
    )
    return (
        neighbours_df.groupBy("id")
        .agg(nearest.alias("nearest"))
        .select("id", F.posexplode("nearest"))
        .selectExpr(
            "id", "CAST(pos + 1 AS BIGINT) AS rank", "col.neighbour", "col.distance"
        )
    )


def _rank_along_curves(df: DataFrame) -> DataFrame:
    position = F.pandas_udf(_compute_curve_positions, "binary")("vector", "curve")
    curves_df = df.withColumn(
        "curve", F.explode(F.sequence(F.lit(1), F.lit(NUM_CURVES)))
    )
    order_by = ["position", F.xxhash64("id"), "id"]
    partitioned = range_partition_series(
        curves_df.withColumn("position", position), _CURVE_KEY, order_by
    )
    return gapless_index(*partitioned, "rank").drop("position")


def _assign_blocks(ranked_df: DataFrame, overlap: int, block_rows: int) -> DataFrame:
    """Add ``is_candidate`` and a ``block`` index based on the running count of candidates."""
    rank = F.col("rank")
    # Replicate rows near a boundary into the adjacent chunk so its window includes their owners.
    chunks = F.sequence(
        integer_divide(rank - overlap, block_rows),
        integer_divide(rank + overlap, block_rows),
    )
    window = (
        Window.partitionBy(*_CURVE_KEY, "chunk")
        .orderBy("rank")
        .rowsBetween(-overlap, overlap)
    )
    flagged_df = stage(
        ranked_df.withColumn("chunk", F.explode(chunks))
        .withColumn(
            "is_candidate", F.min("owner").over(window) != F.max("owner").over(window)
        )
        .where(F.col("chunk") == integer_divide(rank, block_rows))
    )
    aggregates = {"so_far": total(F.col("is_candidate").cast("long"))}
    counted_df = add_running_aggregates(
        flagged_df, series_by_line(_CURVE_KEY, "rank"), aggregates
    )
    return stage(
        counted_df.withColumn("block", integer_divide(F.col("so_far"), block_rows))
    )


def _collect_blocks(df: DataFrame, prefix: str, *split_by: Column) -> DataFrame:
    columns = ("id", "owner", "vector")
    members = F.sort_array(F.collect_list(F.struct(*columns))).alias("members")
    arrays = [F.col("members")[name].alias(f"{prefix}{name}s") for name in columns]
    return (
        df.groupBy(*_CURVE_KEY, "block", *split_by)
        .agg(members)
        .select(*_CURVE_KEY, "block", *arrays)
    )


def _compute_curve_positions(vectors: pd.Series, curves: pd.Series) -> pd.Series:
    points = np.stack(vectors)
    n_dimensions = points.shape[1]
    for curve in curves.unique():
        rng = np.random.default_rng(curve)
        mask = (curves == curve).to_numpy()
        rotation, _ = np.linalg.qr(rng.normal(size=(n_dimensions, n_dimensions)))
        normalised = np.arctan(points[mask] @ rotation / 8) / np.pi + 0.5
        points[mask] = (normalised + rng.random(n_dimensions)) / 2
    cells = (points * 2**_QUANTIZATION_BITS).astype(np.uint32)
    bits = (
        cells[:, None, :] >> np.arange(_QUANTIZATION_BITS, dtype=np.uint32)[::-1, None]
        & 1
    )
    return pd.Series(map(bytes, np.packbits(bits.reshape(len(points), -1), axis=1)))


def _search_blocks(
    count: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for block in (row for batch in batches for row in batch.itertuples()):
        queries = np.stack(block.vectors)
        candidates = np.stack(block.other_vectors)
        scores = (candidates**2).sum(axis=1) - 2 * queries @ candidates.T
        owner_codes, _ = pd.factorize(
            np.concatenate([block.owners, block.other_owners])
        )
        scores[owner_codes[: len(queries), None] == owner_codes[len(queries) :]] = (
            np.inf
        )
        k = min(count, len(candidates))
        query_idx = np.repeat(np.arange(len(queries)), k)
        neighbour_idx = np.argpartition(scores, k - 1, axis=1)[:, :k].ravel()
        distances = np.linalg.norm(
            queries[query_idx] - candidates[neighbour_idx], axis=1
        )
        pairs = {
            "id": block.ids[query_idx],
            "neighbour": block.other_ids[neighbour_idx],
            "distance": distances,
        }
        yield pd.DataFrame(pairs)[np.isfinite(scores[query_idx, neighbour_idx])]
