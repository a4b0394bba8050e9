"""Provably near-optimal segmentation of series of any length into constant-level phases.

Each series is split into chunks, and each chunk is segmented optimally. Only a chunk's first and
last phases can extend into another chunk, so a second, much smaller search over those phases merges
the chunks.

Adding a change point at each chunk boundary to the globally optimal segmentation gives a valid
segmentation of every chunk. The optimal cost is therefore at least the sum of the chunk costs minus
one penalty per boundary. A merged series is accepted if its cost is within the tolerance of this
lower bound, and is otherwise retried with larger chunks. Only an almost noiseless drift triggers a
retry, since a series whose chunks each cost a hundred penalties is always within one percent.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.functions.columns import integer_divide
from rigline.functions.segmentation import find_change_points
from rigline.operators.keyed import attach
from rigline.operators.rows import union_by_name
from rigline.sources.scratch import stage

CHUNK_ROWS = 8192
_GROWTH_FACTOR = 4


def detect_steady_phases(
    points: DataFrame,
    key: Sequence[str],
    value: str,
    *,
    penalty: float,
    tolerance: float = 0.01,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return one row per phase with its key, first ``ts``, number of ``points`` and mean ``level``.

    Points must have a finite value and a zero-based ``position`` within their series. The cost of
    a series is the sum of squared deviations from the levels plus ``penalty`` per phase, and is
    within the relative ``tolerance`` of the optimum. The result is deterministic.
    """
    if penalty <= 0 or tolerance <= 0 or chunk_rows < 1:
        raise ValueError("penalty, tolerance and chunk_rows must be positive.")
    initial_phase_cols = map(
        F.expr, ["1L AS points", "0D AS error", "true AS opens", "true AS closes"]
    )
    pending = points.select(
        *key, "ts", "position", F.col(value).alias("level"), *initial_phase_cols
    )
    accepted = []
    while True:
        phases, retry_keys = _segment_in_chunks(
            pending, key, penalty, tolerance, chunk_rows
        )
        if retry_keys.isEmpty():
            return union_by_name([*accepted, phases]).select(
                *key, "ts", "points", "level"
            )
        accepted.append(attach(phases, retry_keys, key, "left_anti"))
        pending = stage(attach(pending, retry_keys, key, "left_semi"))
        chunk_rows *= _GROWTH_FACTOR


def _segment_in_chunks(
    points: DataFrame,
    key: Sequence[str],
    penalty: float,
    tolerance: float,
    chunk_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the merged phases and the keys of series not proven to be within ``tolerance``."""

    def segment_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        phases = _merge_segments(chunk.sort_values("position"), penalty)
        return phases.assign(
            opens=phases.index == 0, closes=phases.index == len(phases) - 1
        )

    def merge_boundary_phases(boundary_phases: pd.DataFrame) -> pd.DataFrame:
        boundary_phases = boundary_phases.sort_values("position")
        # These phases count as adjacent only across chunk boundaries.
        adjacent_ranges = pairwise(
            [0, *np.flatnonzero(~boundary_phases["opens"]), len(boundary_phases)]
        )
        return pd.concat(
            _merge_segments(boundary_phases.iloc[start:end], penalty)
            for start, end in adjacent_ranges
        )

    chunked = points.withColumn("chunk", integer_divide(F.col("position"), chunk_rows))
    chunk_phases = stage(
        chunked.groupBy(*key, "chunk").applyInPandas(segment_chunk, chunked.schema)
    )
    lower_bound = F.sum(F.col("error") + penalty) - penalty * F.max("chunk")
    lower_bounds = chunk_phases.groupBy(*key).agg(
        lower_bound.alias("bound"), F.max("chunk").alias("borders")
    )
    multi_chunk_series = stage(lower_bounds.where("borders > 0"))

    is_boundary = F.expr("opens OR closes")
    boundary_phases = attach(
        chunk_phases, multi_chunk_series, key, "left_semi", is_boundary
    )
    merged = boundary_phases.groupBy(*key).applyInPandas(
        merge_boundary_phases, chunked.schema
    )
    phases = stage(
        attach(
            chunk_phases, multi_chunk_series, key, "left_anti", is_boundary
        ).unionByName(merged)
    )
    costs = phases.groupBy(*key).agg(F.sum(F.col("error") + penalty).alias("cost"))
    exceeds_tolerance = F.col("cost") > (1 + tolerance) * F.col("bound")
    return phases, attach(
        multi_chunk_series, costs, key, "left_semi", exceeds_tolerance
    )


def _merge_segments(segments: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Merge consecutive segments (single points or phases) into the minimum-cost phases."""
    levels = segments["level"].to_numpy()
    sizes = segments["points"].to_numpy()
    starts = find_change_points(levels, sizes, penalty)
    phase_sizes = np.add.reduceat(sizes, starts)
    phase_levels = np.add.reduceat(levels * sizes, starts) / phase_sizes
    deviations = levels - np.repeat(phase_levels, np.diff(starts, append=len(segments)))
    squared_errors = np.add.reduceat(
        segments["error"].to_numpy() + sizes * deviations**2, starts
    )
    return (
        segments.iloc[starts]
        .reset_index(drop=True)
        .assign(points=phase_sizes, level=phase_levels, error=squared_errors)
    )
