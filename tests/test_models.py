"""Test exact models against direct linear algebra and the others by held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from rigline.models.clusters import cluster
from rigline.models.network import fit_networks, predict_with_networks
from rigline.models.similarity import find_nearest_neighbours
from rigline.plans.moisture import ir_camera_frame_fusion, build_moisture_map
from tests.compare import assert_same_rows


def compute_error_ratios(predictions):
    """Yield each kind's held-out error relative to a baseline that predicts the training mean."""
    for _, group in predictions.dropna(subset="dryness").groupby("kind"):
        held_out = group[group["held_out"]]
        baseline = group.loc[~group["held_out"], "dryness"].mean()
        error = np.linalg.norm(held_out["predicted_dryness"] - held_out["dryness"])
        yield error / np.linalg.norm(baseline - held_out["dryness"])


def best_kmeans_cost(points):
    rng, costs = np.random.default_rng(0), []
    for _ in range(20):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(50):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points).groupby(sq_distances.argmin(axis=1)).mean().values
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def make_vector_df(spark, points, owners):
    pdf = pd.DataFrame(
        {"id": range(len(points)), "owner": owners, "vector": points.tolist()}
    )
    return spark.createDataFrame(pdf.assign(kind="rotary"))


def check_and_compute_recall(neighbours, ids, points, owners):
    """Validate each neighbour's distance and rank, then return recall@5."""
    index_by_id = {point_id: index for index, point_id in enumerate(ids)}
    hits = []
    for point_id, rows in neighbours.sort_values("rank").groupby("id"):
        distances = np.linalg.norm(points - points[index_by_id[point_id]], axis=1)
        distances[owners == owners[index_by_id[point_id]]] = np.inf
        assert list(rows["rank"]) == list(
            range(1, min(5, np.isfinite(distances).sum()) + 1)
        )
        assert rows["neighbour"].is_unique and rows["distance"].is_monotonic_increasing
        expected = [
            distances[index_by_id[neighbour]] for neighbour in rows["neighbour"]
        ]
        np.testing.assert_allclose(rows["distance"], expected, 1e-9)
        hits += list(rows["distance"] <= np.sort(distances)[len(rows) - 1] + 1e-9)
    assert neighbours["id"].nunique() == len(ids)
    return np.mean(hits)


def test_network_learns_nonlinear_function_across_shards(spark):
    df = spark.range(60_000).selectExpr("id", "sin(id) AS a", "sin(id / 7) AS b")
    df = df.selectExpr("*", "'pulse' AS kind", "a * b AS y")
    prediction = predict_with_networks(
        fit_networks(df, ["a", "b"], "y", "id"), ["a", "b"]
    )
    errors_df = df.select((prediction - F.col("y")).alias("error"))
    assert errors_df.agg(F.avg(F.abs("error"))).first()[0] < 0.06


def test_clustering_isolates_outlier_in_large_input(spark):
    points = np.random.default_rng(0).normal(size=(6000, 2)) + np.repeat(
        [[0], [9], [18]], 2000, 0
    )
    points[7] = 2000
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assignments = cluster(make_vector_df(spark, points, 0), 2, 4).toPandas()
    assert sorted(assignments["cluster"].value_counts()) == [1, 1999, 2000, 2000]


def test_cluster_count_is_limited_by_distinct_vectors(spark):
    points = np.repeat([[1.0, 0.0], [-1.0, 0.0]], 5, axis=0)
    assignments = cluster(make_vector_df(spark, points, 0), 2, 4).toPandas()
    assert assignments["cluster"].nunique() == 2 and not assignments["distance"].any()


@pytest.mark.parametrize("others", [3, 2000])
def test_finds_neighbours_outside_dense_single_owner_cluster(spark, others):
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(0, 0.01, (2000, 6)), rng.normal(size=(others, 6))])
    owners = np.concatenate([np.zeros(2000, int), 1 + np.arange(others) % 50])
    neighbours = find_nearest_neighbours(
        make_vector_df(spark, points, owners), 5
    ).toPandas()
    assert (
        check_and_compute_recall(neighbours, range(len(points)), points, owners) >= 0.95
    )


def test_neighbours_do_not_depend_on_partitioning(spark, set_conf):
    points = np.random.default_rng(0).normal(size=(4000, 6))
    owners = np.arange(len(points)) % 7
    coalesced = find_nearest_neighbours(
        make_vector_df(spark, points, owners), 5
    ).toArrow()
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        find_nearest_neighbours(make_vector_df(spark, points, owners), 5), coalesced
    )
    assert (
        check_and_compute_recall(
            coalesced.to_pandas(), range(len(points)), points, owners
        )
        >= 0.95
    )


def test_moisture_map_detects_cold_patch_and_preserves_run_total(spark):
    pixels = [
        {7: 24.1, 8: 28.1, 9: 28.2, 30: None}.get(index, 30.1) for index in range(36)
    ]
    with_glare = [*pixels[:28], 90.0, float("nan")]
    biased = [pixel and pixel + 3.3 for pixel in pixels]
    images = [
        (1, pixels),
        (1, pixels),
        (1, with_glare),
        (2, biased),
        (3, [30.0] * 4),
        (4, [1.0]),
    ]
    frame_rows = [(run_id, "m", 6, image) for run_id, image in images]
    frames_df = spark.createDataFrame(
        frame_rows, ["run_id", "machine", "width", "pixels"]
    )
    estimates_df = spark.createDataFrame(
        [(1, 0.8), (3, 2.0), (4, -1.0)], ["run_id", "fused_dryness"]
    )
    index_cols = ["run_id", "pixel_row", "pixel_col"]
    image = (
        build_moisture_map(frames_df, estimates_df)
        .toPandas()
        .set_index(index_cols)
        .sort_index()
    )
    assert list(image.query("wet").index) == [
        (1, 1, 1),
        (1, 1, 2),
        (2, 1, 1),
        (2, 1, 2),
    ]
    assert image["temp_c"][1, 4, 4] == 30.1 and (1, 5, 0) not in image.index
    assert image["cooling_c"][1].equals(image["cooling_c"][2])
    moisture = image["moisture"]
    assert [moisture[1, 1, 1], moisture[1, 1, 2], moisture[1].sum()] == pytest.approx(
        [0.6, 0.2, 0.8]
    )
    assert moisture[2].isna().all() and [*moisture[3], *moisture[4]] == [0.5] * 4 + [0]
