"""Dynamic time warping (DTW) distance between two array columns."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def dtw_distance(first: Column | str, second: Column | str) -> Column:
    """Return the minimum sum of absolute differences over all end-to-end warping paths."""
    return F.pandas_udf(_dtw_distance_batch, "double")(first, second)


def _dtw_distance_batch(first: pd.Series, second: pd.Series) -> pd.Series:
    return pd.Series(map(_compute_dtw_distance, first, second), dtype=float)


def _compute_dtw_distance(first: np.ndarray, second: np.ndarray) -> float:
    """Compute DTW with one cost matrix row in memory, using a running minimum within each row."""
    if np.array_equal(first, second):
        return 0.0
    shorter, longer = sorted((first, second), key=len)
    row = np.cumsum(np.abs(longer - shorter[0]))
    for value in shorter[1:]:
        cumulative_costs = np.cumsum(np.abs(longer - value))
        row[1:] = np.minimum(row[1:], row[:-1]) - cumulative_costs[:-1]
        row = cumulative_costs + np.minimum.accumulate(row)
    return row[-1]
