"""Test k-means with tightened distance bounds against brute-force Lloyd's algorithm. All vectors are synthetic."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from shelflens.llm import clustering
from shelflens.llm.clustering import (
    cluster_vectors,
    greatest_approach,
    init_centroids,
    quantize_embeddings,
    run_centroid_clustering,
)
from tests.compare import assert_matches_definition


def reference_kmeans(points, centroids, rounds):
    for iteration in range(rounds + 1):
        distances = [
            [
                sum((x - c) ** 2 for x, c in zip(point, centroid))
                for centroid in centroids
            ]
            for point in points
        ]
        labels = [row.index(min(row)) for row in distances]
        if iteration == rounds:
            return centroids, [
                (vec_id, cluster, min(distances[vec_id]))
                for vec_id, cluster in enumerate(labels)
            ]
        clusters = [
            [point for point, label in zip(points, labels) if label == n]
            for n in range(len(centroids))
        ]
        centroids = [
            [sum(coords) // len(members) for coords in zip(*members)] or previous
            for members, previous in zip(clusters, centroids)
        ]


def table(spark, points):
    return spark.createDataFrame(
        list(enumerate(points)), "vec_id bigint, vector array<bigint>"
    ).coalesce(3)


def make_blobs(cluster_std, center_bound):
    rng = np.random.default_rng(5)
    centers = rng.integers(-center_bound, center_bound, (8, 3))
    return (
        (centers[rng.integers(0, 8, 600)] + rng.normal(0, cluster_std, (600, 3)))
        .astype(int)
        .tolist()
    )


@pytest.mark.parametrize(
    "points", [make_blobs(60, 1000), make_blobs(1.5, 2)], ids=["apart", "full of ties"]
)
def test_matches_brute_force_kmeans(spark, points):
    initial_ids = sorted(
        range(len(points)),
        key=lambda vec_id: sha256(f"1:{vec_id}".encode()).hexdigest(),
    )[:9]
    centroids, assignments = reference_kmeans(
        points, [points[vec_id] for vec_id in initial_ids], rounds=4
    )

    vectors_df = table(spark, points)
    result = cluster_vectors(
        vectors_df, init_centroids(vectors_df, clusters=9), rounds=4
    )

    assert (result.centroids.tolist(), sorted(result.assignments.collect())) == (
        centroids,
        assignments,
    )
    assert result.inertias == [
        sum(distance for _, label, distance in assignments if label == n)
        for n in range(9)
    ]


def test_tightened_bound_scans_fewer_vectors_than_max_drift_bound(spark, monkeypatch):
    def max_drift_bound(old_centroids, new_centroids, radii):
        drifts = np.linalg.norm(new_centroids - old_centroids, axis=1)
        return np.array(
            [np.delete(drifts, cluster).max() for cluster in range(len(drifts))]
        )

    vectors_df = table(spark, make_blobs(60, 1000))
    centroids = init_centroids(vectors_df, clusters=8)
    tightened = cluster_vectors(vectors_df, centroids, rounds=2)
    monkeypatch.setattr(clustering, "greatest_approach", max_drift_bound)
    baseline = cluster_vectors(vectors_df, centroids, rounds=2)

    assert tightened.inertias == baseline.inertias
    assert tightened.scanned[0] == 600 and sum(tightened.scanned) < sum(
        baseline.scanned
    )


@pytest.mark.parametrize("dimensions", [1, 2, 5])
def test_distance_decrease_is_bounded_within_cluster_radius(dimensions):
    rng = np.random.default_rng(dimensions)
    bound_ratios = []
    for _ in range(500):
        old_centroids = rng.integers(-20, 20, (2, dimensions))
        radius = rng.integers(0, 15)
        new_centroids = old_centroids + rng.integers(-12, 12, old_centroids.shape)
        directions = rng.normal(size=(400, dimensions))
        points = old_centroids[0] + directions / np.linalg.norm(directions, axis=1)[
            :, None
        ] * radius * rng.choice([1, 1, 0.5], (400, 1))
        distance_decreases = np.linalg.norm(
            points - old_centroids[1], axis=1
        ) - np.linalg.norm(points - new_centroids[1], axis=1)
        bound = greatest_approach(old_centroids, new_centroids, np.array([radius, 0]))[
            0
        ]
        drift = np.linalg.norm(new_centroids[1] - old_centroids[1])
        assert distance_decreases.max() <= bound <= drift * 1.00001
        bound_ratios.append(bound / max(drift, 1))
    assert np.mean(bound_ratios) < 0.5


def write_embeddings(output_dir, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    conflicting_columns = {
        name: pa.array(["x"] * len(rows), pa.string())
        for name in ("vector", "cluster", "x")
    }
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    pq.write_table(
        pa.table(columns | conflicting_columns), output_dir / "embeddings.parquet"
    )
    return str(output_dir)


INVALID_EMBEDDINGS = [
    None,
    [],
    [0.5] * 63,
    [0.5] * 65,
    *(
        [0.5] * 63 + [invalid_value]
        for invalid_value in (None, np.nan, np.inf, -np.inf)
    ),
]


@pytest.mark.parametrize("usable", [0, 1, 5, 40])
def test_handles_invalid_vectors_duplicates_and_fewer_vectors_than_clusters(
    spark, tmp_path, usable
):
    distinct_vectors = np.random.default_rng(6).normal(0, 0.3, (7, 64)).tolist()
    rows = [
        *enumerate(INVALID_EMBEDDINGS, 100),
        *((i % 21 - 3, distinct_vectors[i % 7]) for i in range(usable)),
    ]
    data_dir = write_embeddings(tmp_path, rows)
    result_df = run_centroid_clustering(spark, data_dir)
    assert result_df.count() == usable
    assert_matches_definition(result_df, "lloyd_clusters", data_dir)


def test_rejects_vectors_that_overflow_exact_distances(spark):
    vectors_df = quantize_embeddings(
        spark.sql("SELECT 1 AS vec_id, array(1e12D, 0D) AS embedding"), dimensions=2
    )
    with pytest.raises(PySparkException, match="overflow"):
        cluster_vectors(vectors_df, init_centroids(vectors_df))


def test_sample_embeddings_match_sql_definition(spark, sample_dir):
    assert_matches_definition(
        run_centroid_clustering(spark, sample_dir), "lloyd_clusters", sample_dir
    )
