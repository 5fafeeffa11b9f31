"""Cluster listings by quality score to identify recurring weaknesses."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from shelflens.functions.arithmetic import mean_score
from shelflens.functions.columns import named_columns
from shelflens.operators.listing_days import HAS_LISTING_DAY_KEY
from shelflens.operators.market import LISTING_KEY
from shelflens.session import run_concurrently
from shelflens.sources.schemas import SCORES
from shelflens.sources.tables import read_table
from shelflens.sources.workspace import materialize

_CONVERGENCE_TOLERANCE = (
    0.01  # Stop fitting once no centroid moves by more than this many score points
)


def segment_listings(
    observations: DataFrame, num_segments: int = 4, num_inits: int = 3
) -> DataFrame:
    """Return each listing's five mean scores and k-means ``segment``, numbered from lowest-scoring to highest.

    Listings missing any of the five means are dropped. K-means can converge to a poor local optimum,
    so it runs with ``num_inits`` seeds and the model with the lowest training cost is used.
    """
    mean_aggs = named_columns(**{score: mean_score(score) for score in SCORES})
    profiles = materialize(
        observations.filter(HAS_LISTING_DAY_KEY)
        .groupBy(*LISTING_KEY)
        .agg(*mean_aggs)
        .dropna(subset=SCORES)
    )
    # Cap k at the number of distinct points: MLlib fails if it finds fewer than k initial centroids.
    num_segments = profiles.select(*SCORES).distinct().limit(num_segments).count()
    if num_segments < 2:
        return profiles.withColumn("segment", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(array(*SCORES)))
    make_kmeans = partial(
        KMeans,
        k=num_segments,
        initSteps=num_segments,
        maxIter=100,
        tol=_CONVERGENCE_TOLERANCE,
    )
    models = run_concurrently(
        features_df.sparkSession,
        *(
            partial(make_kmeans(seed=seed).fit, features_df)
            for seed in range(num_inits)
        ),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroid_sums = [centroid.sum() for centroid in best_model.clusterCenters()]
    sorted_cluster_ids = ", ".join(
        str(cluster_id)
        for cluster_id in sorted(
            range(len(centroid_sums)), key=centroid_sums.__getitem__
        )
    )
    segment_expr = f"CAST(array_position(array({sorted_cluster_ids}), prediction) - 1 AS INT) AS segment"
    return best_model.transform(features_df).selectExpr(*profiles.columns, segment_expr)


def run_listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into four segments by quality score."""
    return segment_listings(read_table(spark, data_dir, "observations"))
