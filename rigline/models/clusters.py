"""K-means clustering per kind. Each restart is initialised by k-means|| and scored on all rows."""

from collections.abc import Mapping
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigline.concurrency import run_concurrently
from rigline.models.common import by_kind

NUM_RESTARTS = 6
MAX_ITERATIONS = 500
# Centres have converged once they move less than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.005


def cluster(df: DataFrame, n_dimensions: int, n_clusters: int) -> DataFrame:
    """Add each ``vector``'s ``cluster`` within its ``kind``, and its ``distance`` to the centroid.

    A kind gets fewer than ``n_clusters`` clusters only if it has fewer distinct vectors. Raises
    ``ArithmeticError`` if no restart converges within :data:`MAX_ITERATIONS`.
    """
    kinds = [row["kind"] for row in df.select("kind").distinct().collect()]
    centres = {
        kind: _fit_best_centres(df.filter(F.col("kind") == kind), n_clusters)
        for kind in kinds
    }
    assigned_df = df.withColumn("cluster", _nearest_centre_index(centres))
    means = _means(assigned_df, centres, n_dimensions)
    return assigned_df.withColumn(
        "distance", F.sqrt(F.get(_squared_distances(means), "cluster"))
    )


def _fit_best_centres(df: DataFrame, n_clusters: int) -> np.ndarray:
    distinct_vectors = sorted(
        row["vector"] for row in df.select("vector").distinct().take(n_clusters + 1)
    )
    if len(distinct_vectors) <= n_clusters or n_clusters == 1:
        return np.array(distinct_vectors[:n_clusters])
    features_df = df.select(array_to_vector("vector").alias("features"))

    def fit_kmeans(seed: int) -> KMeansModel:
        params = {
            "initSteps": n_clusters,
            "maxIter": MAX_ITERATIONS,
            "tol": CONVERGENCE_TOLERANCE,
        }
        return KMeans(k=n_clusters, seed=seed, **params).fit(features_df)

    restarts = [partial(fit_kmeans, seed) for seed in range(NUM_RESTARTS)]
    models = run_concurrently(df.sparkSession, *restarts)
    converged = [model for model in models if model.summary.numIter < MAX_ITERATIONS]
    if not converged:
        raise ArithmeticError(
            f"No k-means restart settled within {MAX_ITERATIONS} steps."
        )
    return np.array(
        min(converged, key=lambda model: model.summary.trainingCost).clusterCenters()
    )


def _squared_distances(centres: Mapping[str, np.ndarray]) -> Column:
    def squared_distance_to(centre: np.ndarray) -> Column:
        diffs = [f"(vector[{i}] - {value:.17e})" for i, value in enumerate(centre)]
        return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return by_kind(
        centres,
        lambda kind_centres: F.array(*map(squared_distance_to, kind_centres)),
        "array<double>",
    )


def _nearest_centre_index(centres: Mapping[str, np.ndarray]) -> Column:
    distances = _squared_distances(centres)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _means(
    assigned_df: DataFrame, centres: Mapping[str, np.ndarray], n_dimensions: int
) -> dict[str, np.ndarray]:
    mean_vector = F.array(*(F.expr(f"avg(vector[{i}])") for i in range(n_dimensions)))
    means = {kind: kind_centres.copy() for kind, kind_centres in centres.items()}
    for kind, cluster_id, vector in (
        assigned_df.groupBy("kind", "cluster").agg(mean_vector).collect()
    ):
        means[kind][cluster_id] = vector
    return means
