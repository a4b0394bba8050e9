"""PCA whitening of embeddings along their leading principal components.

The covariance matrix is never materialised. The eigensolver only needs its product with a few
vectors, which takes one pass over the packed rows: each task centres its rows, performs two matrix
multiplications, and emits a matrix whose size is independent of the row count. Input rows are never
shuffled, so duplicate vectors cause no skew. Cached blocks on a lost executor are recomputed from
the input.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.functions.columns import column
from rigline.llm.arrays import sizes_to_offsets
from rigline.llm.batches import Columns, map_partitions, map_chunks, map_values
from rigline.llm.jacobi_davidson import SolverConfig, compute_leading_eigenpairs

# Target minimum of packed bytes per task in each pass, to amortise task startup overhead.
_TASK_BYTES = 16 << 20
# Maximum number of partial sums combined by a single task or by the driver.
_FAN_IN = 64
# Differences between coordinates below this magnitude fit in 64 bits.
_MAX_COORDINATE = 2.0**61
_MAX_DECIMAL = 10**38 - 1


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes each vector element ``c`` to the integer ``floor(scale * c) + shift``.

    Integer sums are exact, so the mean does not depend on how the rows are partitioned.
    """

    scale: float = 2.0**30
    shift: int = 0

    def points(
        self, vectors: pa.Array, dimension: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of valid vectors of this dimension, and their quantized rows."""
        indices = np.flatnonzero(_lengths(vectors) == dimension)
        values = vectors.take(indices).flatten().to_numpy(zero_copy_only=False)
        with np.errstate(over="ignore"):
            scaled = np.floor(self.scale * values).reshape(len(indices), dimension)
        is_valid = (np.abs(scaled) < _MAX_COORDINATE).all(axis=1) & (dimension > 0)
        return indices[is_valid], scaled[is_valid].astype(np.int64) + self.shift


@dataclass(frozen=True)
class Centroid:
    """The exact mean of ``n`` points, stored as per-coordinate ``sums`` in Python integers."""

    n: int
    sums: np.ndarray

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Subtract the mean from the points, integer part first to avoid precision loss."""
        mean_floor, remainder = self._parts
        return (points - mean_floor) - remainder / self.n

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """Return ``n**2`` times each point's squared distance from the mean, as a Python integer."""
        mean_floor, remainder = self._parts
        deltas = points - mean_floor
        max_delta = int(np.abs(deltas).max(initial=0))
        if len(mean_floor) * max_delta * max(max_delta, self.n) >= 2**63:
            deltas = deltas.astype(object)
        squared_norms = (deltas * deltas).sum(axis=1).astype(object)
        cross_terms = (deltas @ remainder).astype(object)
        return (
            self.n**2 * squared_norms
            - 2 * self.n * cross_terms
            + (remainder.astype(object) ** 2).sum()
        )

    @cached_property
    def _parts(self) -> tuple[np.ndarray, np.ndarray]:
        return (self.sums // self.n).astype(np.int64), (self.sums % self.n).astype(
            np.int64
        )


@dataclass(frozen=True)
class WhiteningModel:
    """Principal ``axes`` as unit column vectors, with descending ``variances`` in grid units.

    ``identity_error`` is the maximum absolute elementwise difference between the covariance of the
    whitened training rows and the identity matrix.
    """

    grid: QuantizationGrid
    centre: Centroid
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def apply(self, points: np.ndarray) -> np.ndarray:
        """Return the whitened coordinates of quantized points."""
        stddevs = np.where(self.variances > 0, np.sqrt(self.variances), np.inf)
        return self.centre.centred(points) @ self.axes / stddevs


def fit_whitening(
    rows: DataFrame,
    components: int,
    grid: QuantizationGrid = QuantizationGrid(),
    vector: str = "embedding",
    solver: SolverConfig = SolverConfig(),
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors, capping ``components`` at their dimension.

    A vector is invalid if it is null or empty, if any element is null, non-finite or at least
    ``2**61`` grid steps from zero, or if its length is not the most common one (ties go to the
    greatest length). Covariances use the divisor ``n``, and rows are not deduplicated.

    Each axis is oriented so that its largest-magnitude element is positive. Components with equal
    variances get arbitrary orthonormal axes. A component with numerically negligible variance is
    assigned variance 0 and whitens to 0, giving an ``identity_error`` of 1. If there are no valid
    vectors, the model has no components.
    """
    if components < 1:
        raise ValueError("components must be positive.")
    vectors = rows.select(_as_double_array(vector).alias("vector"))
    schema = "dimension INT, n BIGINT, points BINARY"
    blocks = map_chunks(
        vectors, lambda batch: _pack_vectors(batch[0], grid), schema, "vector"
    ).persist()
    try:
        size_aggs = [
            F.sum("n").alias("n"),
            F.sum(F.octet_length("points")).alias("size"),
        ]
        dimension_stats = blocks.groupBy("dimension").agg(*size_aggs)
        if (
            most_common := dimension_stats.sort(
                F.desc("n"), F.desc("dimension")
            ).first()
        ) is None:
            return WhiteningModel(
                grid, Centroid(0, np.empty(0, object)), np.empty((0, 0)), np.empty(0)
            )
        valid_blocks = blocks.filter(
            F.col("dimension") == most_common.dimension
        ).select("points")
        num_tasks = min(
            ceil(most_common.size / _TASK_BYTES), valid_blocks.rdd.getNumPartitions()
        )
        return _fit_model(
            _PackedPoints(valid_blocks.coalesce(num_tasks), num_tasks),
            most_common.n,
            grid,
            components,
            solver,
        )
    finally:
        blocks.unpersist()


def whiten(
    rows: DataFrame,
    model: WhiteningModel,
    vector: str = "embedding",
    keep: Sequence[str] = ("vec_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``whitened`` vector for each row with a valid vector.

    ``deviation`` is the exact result of :meth:`Centroid.deviations`, or null beyond 38 digits.
    Duplicate rows are preserved, and empty input produces an empty result. Other columns are ignored
    regardless of their names, and an output column replaces a ``keep`` column of the same name.
    """

    def whiten_batch(vectors: pa.Array) -> Columns:
        valid_indices, points = model.grid.points(vectors, len(model.axes))
        sizes = np.zeros(len(vectors), np.int64)
        deviations = np.full(len(vectors), None)
        sizes[valid_indices], exact_deviations = len(
            model.variances
        ), model.centre.deviations(points)
        deviations[valid_indices] = np.where(
            exact_deviations <= _MAX_DECIMAL, exact_deviations, None
        )
        offsets = sizes_to_offsets(sizes).astype(np.int32)
        values = model.apply(points).ravel()
        return [
            pa.ListArray.from_arrays(offsets, values, mask=pa.array(sizes == 0)),
            deviations,
        ]

    schema = "whitened ARRAY<DOUBLE>, deviation DECIMAL(38, 0)"
    return map_values(
        rows, _as_double_array(vector), whiten_batch, schema, keep
    ).filter("whitened IS NOT NULL")


@dataclass(frozen=True)
class _PackedPoints:
    """Packed points in a known number of partitions."""

    blocks: DataFrame
    tasks: int

    def sum(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply ``func`` to each block of points and sum the results with a tree aggregation."""
        partial_sums, num_tasks = (
            _sum_per_partition(
                self.blocks, lambda packed: func(_unpack_block(*packed))
            ),
            self.tasks,
        )
        while num_tasks > _FAN_IN:
            num_tasks = ceil(num_tasks / _FAN_IN)
            partial_sums = _sum_per_partition(
                partial_sums.repartition(num_tasks), lambda partial_sum: partial_sum
            )
        return sum(pickle.loads(row[0]) for row in partial_sums.collect())


def _fit_model(
    packed_points: _PackedPoints,
    n: int,
    grid: QuantizationGrid,
    components: int,
    solver: SolverConfig,
) -> WhiteningModel:
    centroid = Centroid(n, packed_points.sum(_exact_sums))

    def multiply_by_covariance(vectors: np.ndarray) -> np.ndarray:
        def multiply_block(points: np.ndarray) -> np.ndarray:
            centred = centroid.centred(points)
            return centred.T @ (centred @ vectors)

        return packed_points.sum(multiply_block) / n

    variances, axes, _ = compute_leading_eigenpairs(
        multiply_by_covariance, len(centroid.sums), components, solver
    )
    variances[variances <= solver.tolerance * variances[0]] = 0.0
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    model = WhiteningModel(grid, centroid, axes, variances)

    def compute_moments(points: np.ndarray) -> np.ndarray:
        # Whitened points are already centred, since the exact mean was subtracted first.
        return np.append(
            np.square(centroid.centred(points)).sum(), _gram_matrix(model.apply(points))
        )

    [total_variance], covariance = np.split(packed_points.sum(compute_moments) / n, [1])
    error = np.abs(covariance - np.eye(len(variances)).ravel()).max()
    return replace(
        model, total_variance=float(total_variance), identity_error=float(error)
    )


def _sum_per_partition(pickled_df: DataFrame, func: Callable) -> DataFrame:
    """Apply ``func`` to each unpickled value and return one pickled sum per partition."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        values = (
            pickle.loads(value.as_buffer()) for batch in batches for value in batch[0]
        )
        yield [[pickle.dumps(sum(map(func, values)))]]

    return map_partitions(pickled_df, sum_batches, "sum BINARY")


def _pack_vectors(vectors: pa.Array, grid: QuantizationGrid) -> Columns:
    """Pack one block per vector length, as coordinate minimums plus deltas in the smallest dtype."""
    blocks = []
    for dimension in np.unique(_lengths(vectors)).tolist():
        _, points = grid.points(vectors, dimension)
        if len(points):
            deltas = points - (minimums := points.min(axis=0))
            packed = minimums, deltas.astype(np.min_scalar_type(deltas.max()))
            blocks.append((dimension, len(points), pickle.dumps(packed)))
    return list(zip(*blocks))


def _unpack_block(minimums: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    return minimums + deltas.astype(np.int64)


def _exact_sums(points: np.ndarray) -> np.ndarray:
    """Sum each coordinate, adding the high and low 32 bits separately to avoid overflow."""
    high, low = (half.sum(axis=0).astype(object) for half in np.divmod(points, 2**32))
    return high * 2**32 + low


def _gram_matrix(matrix: np.ndarray) -> np.ndarray:
    return matrix.T @ matrix


def _lengths(vectors: pa.Array) -> np.ndarray:
    return pc.list_value_length(vectors).fill_null(0).to_numpy()


def _as_double_array(vector: str) -> Column:
    return column(vector).cast("array<double>")
