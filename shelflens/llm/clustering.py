"""K-means clustering of embeddings that matches Lloyd's algorithm exactly but skips most distance computations.

Each vector stores a lower bound on its distance to every centroid other than its assigned one. While the assigned
centroid is closer than that bound, the assignment cannot change. Only the remaining vectors are compared with every
centroid.

When centroids move, the bounds must be lowered. The triangle inequality would subtract the largest centroid drift.
However, each cluster lies within a bounding sphere, and a centroid that moves past or away from that sphere gets
closer by much less than its drift. The tighter update is derived in the plane through the sphere's centre and the
centroid's old and new positions (Rysavy and Hamerly, "Geometric methods to accelerate k-means algorithms", 2016).

Vectors and centroids are integers, so results are independent of row order and hardware. Vectors are never shuffled:
each iteration reads them with their bounds and writes them back to the workspace, and only per-cluster aggregates
leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from shelflens.functions.columns import named_columns
from shelflens.llm.corpus import read_corpus
from shelflens.llm.tasks import slice_by_weight
from shelflens.sources.workspace import materialize_as_parquet

_STATE_SCHEMA = "vec_id bigint, vector array<bigint>, cluster int, distance bigint, bound double, scanned boolean"
_DISTANCES_PER_BATCH = 1 << 21
_MAX_SQUARED_NORM = (
    2.0**61
)  # Below this limit, squared distances between vectors fit in 64 bits
_BOUND_MARGIN = 1e-6  # Loosen bounds by this relative margin to absorb rounding error


@dataclass(frozen=True)
class ClusteringResult:
    """Result of ``cluster_vectors``.

    Attributes:
        centroids: One row per cluster.
        assignments: Each ``vec_id`` with its ``cluster`` and its squared ``distance`` to that cluster's centroid.
        inertias: Sum of squared distances per cluster.
        scanned: Number of vectors compared with every centroid in each assignment step.
    """

    centroids: np.ndarray
    assignments: DataFrame
    inertias: list[int]
    scanned: list[int]


def quantize_embeddings(
    embeddings: DataFrame, dimensions: int = 64, steps: int = 64
) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to an integer ``vector`` using ``floor(steps * x)``.

    Drops rows with a null id, the wrong number of dimensions, or a null or non-finite component.
    """
    is_valid = f"size(embedding) = {dimensions} AND forall(embedding, x -> abs(DOUBLE(x)) < DOUBLE('infinity'))"
    columns = named_columns(
        vec_id="CAST(vec_id AS BIGINT)",
        vector=f"transform(embedding, x -> floor({steps} * DOUBLE(x)))",
    )
    return embeddings.filter(f"vec_id IS NOT NULL AND {is_valid}").select(*columns)


def init_centroids(vectors: DataFrame, clusters: int = 16, seed: int = 1) -> np.ndarray:
    """Select up to ``clusters`` vectors as initial centroids, in ascending order of SHA-256 of ``<seed>:<vec_id>``.

    Ties between rows with the same id are broken by their vector components.
    """
    sample_df = vectors.orderBy(
        expr(f"sha2(concat('{seed}:', vec_id), 256)"), "vector"
    ).limit(clusters)
    return np.array([row.vector for row in sample_df.collect()], np.int64)


def cluster_vectors(
    vectors: DataFrame, centroids: np.ndarray, rounds: int = 3
) -> ClusteringResult:
    """Run ``rounds`` k-means iterations (assign vectors, update centroids), followed by a final assignment step.

    Ties go to the centroid with the lowest index. Each centroid is updated to the floored mean of its vectors, or
    left unchanged if its cluster is empty. Duplicate rows are counted separately. Vectors whose squared distances
    could overflow 64 bits raise an error. If there are no centroids, the assignments are empty.
    """
    state_df = vectors.select(
        "vec_id", "vector", *named_columns(cluster="0", distance="0L", bound="0D")
    )
    if not len(centroids):
        return ClusteringResult(
            centroids, state_df.select("vec_id", "cluster", "distance").limit(0), [], []
        )
    bound_decrements = np.zeros(len(centroids))
    scan_totals = []
    for _ in range(rounds):
        state_df = materialize_as_parquet(
            _assign_clusters(state_df, centroids, bound_decrements), "clusters"
        )
        sizes, squared_radii, _, scan_counts = _compute_cluster_stats(
            state_df, len(centroids)
        )
        means = (
            _sum_vectors_by_cluster(state_df, centroids.shape)
            // np.maximum(sizes, 1)[:, None]
        )
        new_centroids = np.where(sizes[:, None] > 0, means, centroids)
        centroids, bound_decrements = new_centroids, greatest_approach(
            centroids, new_centroids, np.sqrt(squared_radii)
        )
        scan_totals.append(int(scan_counts.sum()))
    state_df = materialize_as_parquet(
        _assign_clusters(state_df, centroids, bound_decrements).drop("vector", "bound"),
        "clusters",
    )
    _, _, inertias, scan_counts = _compute_cluster_stats(state_df, len(centroids))
    return ClusteringResult(
        centroids,
        state_df.drop("scanned"),
        inertias.tolist(),
        [*scan_totals, int(scan_counts.sum())],
    )


def greatest_approach(
    old_centroids: np.ndarray, new_centroids: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """For each old centroid's bounding sphere, bound how much closer any other centroid has moved to a point in it.

    When a centroid moves by ``d``, its distance to a point decreases by at most ``d * cos(a)``, where ``a`` is the
    angle between its direction of movement and the direction to that point. This holds when measured from its old
    position. Measuring from the midpoint of the move gives a tighter bound, valid while the cosine is non-negative.
    """
    old_centroids, new_centroids = old_centroids.astype(float), new_centroids.astype(
        float
    )
    drifts = np.linalg.norm(new_centroids - old_centroids, axis=1)
    directions = (new_centroids - old_centroids) / np.where(drifts > 0, drifts, 1)[
        :, None
    ]
    bound_decrements = np.zeros(len(old_centroids))
    for cluster in range(len(old_centroids) if len(old_centroids) > 1 else 0):
        start_cosines, midpoint_cosines = (
            _max_cosine_to_sphere(
                old_centroids[cluster] - origins, directions, radii[cluster]
            )
            for origins in (old_centroids, (old_centroids + new_centroids) / 2)
        )
        cosines = (
            np.minimum(start_cosines, np.maximum(midpoint_cosines, 0)) + _BOUND_MARGIN
        )
        bound_decrements[cluster] = np.delete(drifts * cosines, cluster).max()
    return bound_decrements


def _max_cosine_to_sphere(
    centres: np.ndarray, directions: np.ndarray, radius: float
) -> np.ndarray:
    """Return the cosine of the smallest angle between each direction and any ray from the origin into its sphere.

    If the direction misses the sphere, the closest ray is a tangent.
    """
    centre_distances = np.linalg.norm(centres, axis=1)
    is_outside = centre_distances > radius * (1 + _BOUND_MARGIN)
    centre_distances[~is_outside] = radius + 1
    centre_angles = np.arccos(
        np.clip((centres * directions).sum(axis=1) / centre_distances, -1, 1)
    )
    return np.where(
        is_outside,
        np.cos(np.maximum(centre_angles - np.arcsin(radius / centre_distances), 0)),
        1,
    )


def _assign_clusters(
    state_df: DataFrame, centroids: np.ndarray, bound_decrements: np.ndarray
) -> DataFrame:
    """Lower each vector's ``bound`` by its cluster's decrement, then rescan vectors whose assignment may change."""

    def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        cluster = np.array(batch["cluster"])
        if np.square(vectors, dtype=float).sum(axis=1).max() >= _MAX_SQUARED_NORM:
            raise ValueError(
                "squared distances between these vectors would overflow; quantize them with fewer steps"
            )
        distance = np.square(vectors - centroids[cluster]).sum(axis=1)
        bound = batch["bound"].to_numpy() - bound_decrements[cluster]
        needs_scan = np.sqrt(distance) >= bound
        cluster[needs_scan], distance[needs_scan], bound[needs_scan] = _scan(
            vectors[needs_scan], centroids
        )
        updated_columns = {
            "cluster": cluster,
            "distance": distance,
            "bound": bound,
            "scanned": needs_scan,
        }
        return pa.record_batch(
            {"vec_id": batch["vec_id"], "vector": batch["vector"]} | updated_columns
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                assign_batch,
                slice_by_weight(
                    batch, np.full(len(batch), len(centroids)), _DISTANCES_PER_BATCH
                ),
            )

    return state_df.select("vec_id", "vector", "cluster", "bound").mapInArrow(
        assign_partition, _STATE_SCHEMA
    )


def _scan(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid, its squared distance, and a lower bound on the second-nearest distance."""
    squared_distances = (
        np.square(vectors).sum(axis=1)[:, None]
        - 2 * vectors @ centroids.T
        + np.square(centroids).sum(axis=1)
    )
    nearest = squared_distances.argmin(axis=1)
    distances = np.sqrt(squared_distances)
    distances[np.arange(len(vectors)), nearest] = np.inf
    return (
        nearest,
        squared_distances.min(axis=1),
        distances.min(axis=1) * (1 - _BOUND_MARGIN),
    )


def _compute_cluster_stats(state_df: DataFrame, clusters: int) -> np.ndarray:
    """Return each cluster's size, squared radius, inertia and number of scanned vectors."""
    aggregates = named_columns(
        size="count(*)",
        radius="max(distance)",
        inertia="sum(distance)",
        scans="count_if(scanned)",
    )
    stats = np.zeros((len(aggregates), clusters), np.int64)
    for cluster, *values in state_df.groupBy("cluster").agg(*aggregates).collect():
        stats[:, cluster] = values
    return stats


def _sum_vectors_by_cluster(state_df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    components_df = state_df.selectExpr(
        "cluster", "posexplode(vector) AS (place, component)"
    )
    totals = components_df.groupBy("cluster", "place").sum("component").toArrow()
    cluster, dimension, total = (column.to_numpy() for column in totals.columns)
    sums = np.zeros(shape, np.int64)
    sums[cluster, dimension] = total
    return sums


def run_centroid_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with k-means (k=16, 3 iterations) and return assignments, inertias and centroid hashes."""
    vectors = quantize_embeddings(read_corpus(spark, data_dir, "embeddings"))
    clustering = cluster_vectors(vectors, init_centroids(vectors))
    centroid_hashes = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.assignments.select(
        "*",
        get(lit(clustering.inertias).cast("array<bigint>"), "cluster").alias(
            "cluster_inertia"
        ),
        lit(sum(clustering.inertias)).cast("bigint").alias("inertia"),
        get(lit(centroid_hashes).cast("array<string>"), "cluster").alias(
            "centroid_sha256"
        ),
    )
