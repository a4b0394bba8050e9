"""Fit ``floor + amplitude * exp(-t / tau)`` to many series of any length.

For a fixed ``tau`` the fit is linear and needs only a few sums, which can be aggregated per shard.
The sums are smooth in ``log(tau)``, so interpolating them from 64 Chebyshev nodes is accurate to
about twelve digits at every ``tau``. The search for the best ``tau`` runs on the interpolants, so
no task ever holds a long series in memory.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigline.operators.keyed import attach
from rigline.operators.shards import Shard, sum_over_shards
from rigline.sources.scratch import stage

POINTS_PER_SHARD = 8192

_CHEBYSHEV_NODES = chebyshev.chebpts1(64)
_SCAN_GRID = np.linspace(-1, 1, 257)
_BISECTION_STEPS = 36


def fit_decay(
    df: DataFrame, key: Sequence[str], t: str, y: str, tau_range: tuple[float, float]
) -> DataFrame:
    """Fit an exponential decay to each key's series by least squares.

    Returns one row per key with ``points``, ``floor``, ``amplitude``, ``tau`` and ``rmse``. Each
    series must have one ``y`` per ``t``, and time is measured from its earliest ``t``. The RMSE is
    computed on the input points using the returned parameters.
    """
    tau_min, tau_max = tau_range

    def to_tau(position: np.ndarray) -> np.ndarray:
        return np.clip(
            tau_min * (tau_max / tau_min) ** ((position + 1) / 2), tau_min, tau_max
        )

    def sum_moments(shard: Shard) -> np.ndarray:
        # expm1 preserves precision when a series is much shorter than tau.
        decay = np.expm1(-shard.values[:, :1] / to_tau(_CHEBYSHEV_NODES))
        values = shard.values[:, 1:]
        return np.hstack([values, decay, decay * decay, decay * values]).sum(axis=0)

    @F.pandas_udf("floor DOUBLE, amplitude DOUBLE, tau DOUBLE")
    def fit_parameters(sums: pd.Series, counts: pd.Series) -> pd.DataFrame:
        floor, amplitude, position = _find_best_fit(
            np.stack(sums) / counts.to_numpy()[:, None]
        )
        return pd.DataFrame(
            {"floor": floor, "amplitude": amplitude, "tau": to_tau(position)}
        )

    series_stats = stage(
        df.groupBy(*key).agg(F.count("*").alias("points"), F.min(t).alias("_origin"))
    )
    points = attach(df, series_stats, key).withColumn(t, F.col(t) - F.col("_origin"))
    sums = sum_over_shards(
        points,
        [*key, "points"],
        [t, y],
        sum_moments,
        size="points",
        row_id=t,
        shard_rows=POINTS_PER_SHARD,
    )
    fits = sums.select(*key, fit_parameters("sums", "points").alias("fit")).select(
        *key, "fit.*"
    )
    residual = F.col(y) - (
        F.col("floor") + F.col("amplitude") * F.exp(-F.col(t) / F.col("tau"))
    )
    return (
        attach(points, fits, key)
        .groupBy(*key, "points", "floor", "amplitude", "tau")
        .agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))
    )


def _find_best_fit(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute each series' floor, amplitude and ``log(tau)`` scaled to [-1, 1] from its moments."""
    y_mean = moments[:, :1]
    decay_mean, square_mean, product_mean = np.split(moments[:, 1:], 3, axis=1)
    interpolants = [
        _fit_chebyshev(values)
        for values in (
            decay_mean,
            square_mean - decay_mean * decay_mean,
            product_mean - decay_mean * y_mean,
        )
    ]
    position = _maximise_explained_variance(*interpolants[1:])
    decay_mean, variance, covariance = (
        _evaluate_chebyshev(coefficients, position) for coefficients in interpolants
    )
    amplitude = np.divide(
        covariance, variance, out=np.zeros_like(variance), where=variance > 0
    )
    return y_mean[:, 0] - amplitude * (1 + decay_mean), amplitude, position


def _fit_chebyshev(node_values: np.ndarray) -> np.ndarray:
    """Return one column of Chebyshev coefficients for each row of ``node_values``."""
    return np.linalg.solve(
        chebyshev.chebvander(_CHEBYSHEV_NODES, len(_CHEBYSHEV_NODES) - 1), node_values.T
    )


def _evaluate_chebyshev(coefficients: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return chebyshev.chebval(positions, coefficients, tensor=False)


def _maximise_explained_variance(
    variance: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Find the argmax of ``covariance ** 2 / variance`` by grid search and derivative bisection."""
    basis = chebyshev.chebvander(_SCAN_GRID, len(_CHEBYSHEV_NODES) - 1)
    grid_variance = basis @ variance
    peak_index = np.argmax(
        (basis @ covariance) ** 2 / np.where(grid_variance > 0, grid_variance, np.inf),
        axis=0,
    )
    left = _SCAN_GRID.take(peak_index - 1, mode="clip")
    right = _SCAN_GRID.take(peak_index + 1, mode="clip")
    interpolants = (
        variance,
        covariance,
        chebyshev.chebder(variance),
        chebyshev.chebder(covariance),
    )
    for _ in range(_BISECTION_STEPS):
        midpoint = (left + right) / 2
        v, c, v_slope, c_slope = (
            _evaluate_chebyshev(coefficients, midpoint) for coefficients in interpolants
        )
        is_increasing = c * (2 * c_slope * v - c * v_slope) > 0
        left = np.where(is_increasing, midpoint, left)
        right = np.where(is_increasing, right, midpoint)
    return (left + right) / 2
