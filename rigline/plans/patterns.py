"""Run similarity, clustering and anomaly detection on recorder features standardised per kind."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.experiments.features import RECORDER_FEATURES, fully_recorded
from rigline.experiments.runs import get_runs_with_settings
from rigline.functions.settings import SETTING_COLUMNS, setting_is_complete
from rigline.models.clusters import cluster
from rigline.models.common import (
    by_kind,
    covariance_matrix,
    fit_scalings,
    standardised,
    standardised_vector,
    weighted_sum,
)
from rigline.models.similarity import find_nearest_neighbours
from rigline.operators.keyed import attach
from rigline.sources.scratch import stage
from rigline.sources.tables import Fleet

NUM_NEIGHBOURS = 5
NUM_REGIMES = 4

# Added to the diagonal of the residual covariance matrix to keep it invertible.
COVARIANCE_FLOOR = 0.001
# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
ANOMALY_THRESHOLD = 22.46


def similar_runs(
    spark: SparkSession, data_dir: str, *, neighbours: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find each run's nearest neighbours among runs on other machines of the same kind."""
    vectors = _build_run_vectors(Fleet(spark, data_dir)).toDF(
        "id", "owner", "kind", "vector"
    )
    matches = find_nearest_neighbours(vectors, neighbours)
    return matches.toDF("run_id", "neighbour_rank", "neighbour_run_id", "distance")


def run_regimes(
    spark: SparkSession, data_dir: str, *, regimes: int = NUM_REGIMES
) -> DataFrame:
    """Cluster each kind's runs by recorder features; a regime's ID is its lowest ``run_id``."""
    runs = cluster(
        _build_run_vectors(Fleet(spark, data_dir)), len(RECORDER_FEATURES), regimes
    )
    regime_ids = runs.groupBy("kind", "cluster").agg(F.min("run_id").alias("regime_id"))
    # Small enough to broadcast: one row per kind and regime.
    runs_with_regime = runs.join(F.broadcast(regime_ids), ["kind", "cluster"])
    return runs_with_regime.select("run_id", "kind", "regime_id", "distance")


def run_anomaly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each run against fleet runs with the same setting, e.g. to detect a heater fault.

    The score is the squared Mahalanobis distance of the run from its setting's mean.
    """
    runs = stage(
        _get_fully_recorded_runs(Fleet(spark, data_dir)).filter(setting_is_complete())
    )
    scalings = fit_scalings(runs, RECORDER_FEATURES)
    scaled = runs.withColumns(
        {name: standardised(scalings, name) for name in RECORDER_FEATURES}
    )
    setting_means = scaled.groupBy("kind", *SETTING_COLUMNS).agg(
        *(F.avg(name).alias(f"normal_{name}") for name in RECORDER_FEATURES)
    )
    residuals = attach(scaled, setting_means, ["kind", *SETTING_COLUMNS]).withColumns(
        {name: F.expr(f"{name} - normal_{name}") for name in RECORDER_FEATURES}
    )
    covariances = residuals.groupBy("kind").agg(covariance_matrix(RECORDER_FEATURES))
    score = by_kind(dict(covariances.collect()), _squared_mahalanobis).alias("score")
    scored = residuals.select("run_id", "machine", "kind", score)
    return scored.withColumn("anomalous", F.col("score") > ANOMALY_THRESHOLD)


def _squared_mahalanobis(covariance: list[list[float]]) -> Column:
    regularised = np.array(covariance) + COVARIANCE_FLOOR * np.eye(len(covariance))
    whitening = np.linalg.inv(np.linalg.cholesky(regularised))
    return sum(
        weighted_sum(dict(zip(RECORDER_FEATURES, row))) ** 2 for row in whitening
    )


def _get_fully_recorded_runs(fleet: Fleet) -> DataFrame:
    runs = get_runs_with_settings(fleet.protocol(), fleet.machines())
    return fully_recorded(runs, fleet.readings(), fleet.count("recorder_readings"))


def _build_run_vectors(fleet: Fleet) -> DataFrame:
    runs = stage(_get_fully_recorded_runs(fleet))
    vector = standardised_vector(
        fit_scalings(runs, RECORDER_FEATURES), RECORDER_FEATURES
    )
    return stage(runs.select("run_id", "machine", "kind", vector.alias("vector")))
