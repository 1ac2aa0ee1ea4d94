"""Behavioural segmentation using k-means on the count features."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, log1p, row_number

from visitloom.functions.columns import sum_columns
from visitloom.operators.joins import lookup_join
from visitloom.schemas import COUNT_FEATURES
from visitloom.sources.exports import export_parquet
from visitloom.sources.scratch import materialize


def cluster_users(
    features: DataFrame, output_dir: str, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Assign each account a ``cluster_id`` and write cluster sizes and log1p-scale centres to ``<output_dir>/centres``.

    Accounts with identical counts are aggregated into one weighted point, so training uses only distinct combinations.
    If there are at most ``n_clusters`` points, each gets its own cluster.
    """
    counts = materialize(features.select("user_id", *COUNT_FEATURES), "count-features")
    feature_vector = array_to_vector(array(*map(log1p, COUNT_FEATURES)))
    points = (
        counts.groupBy(COUNT_FEATURES)
        .agg(count("*").alias("users"))
        .withColumn("features", feature_vector)
    )
    # Sort the points so that seeded centre initialization is deterministic.
    points = materialize(points.orderBy(COUNT_FEATURES), "points")
    if len(points.take(n_clusters + 1)) <= n_clusters:
        assignments = points.withColumn(
            "cluster_id", row_number().over(Window.orderBy(COUNT_FEATURES)) - 1
        )
    else:
        assignments = min(
            (_fit_kmeans(points, n_clusters, seed) for seed in range(n_init)),
            key=_model_sort_key,
        ).transform(points)
    centres = [
        (F.sum(log1p(name) * col("users")) / F.sum("users")).alias(name)
        for name in COUNT_FEATURES
    ]
    export_parquet(
        assignments.groupBy("cluster_id").agg(*sum_columns("users"), *centres),
        f"{output_dir}/centres",
    )
    return lookup_join(counts, assignments, COUNT_FEATURES, "inner").select(
        "user_id", "cluster_id"
    )


def _fit_kmeans(points: DataFrame, n_clusters: int, seed: int) -> KMeansModel:
    # Random initialization always yields k centres; k-means|| usually yields better ones.
    init_mode = "k-means||" if seed else "random"
    # The block solver fails if k-means|| yields fewer than k centres.
    kmeans = KMeans(
        k=n_clusters, initMode=init_mode, seed=seed, maxIter=200, tol=1e-6, solver="row"
    )
    return kmeans.setWeightCol("users").setPredictionCol("cluster_id").fit(points)


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Order models by fewest empty clusters, then by lowest training cost."""
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
