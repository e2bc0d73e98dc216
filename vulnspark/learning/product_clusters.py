"""Cluster products into risk profiles with k-means on severity and attack vector distributions."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.operators.joins import join_skewed
from vulnspark.operators.views import get_affected_products, get_current_ratings
from vulnspark.sources.scratch import materialize_with_metrics
from vulnspark.tables import ATTACK_VECTORS, SEVERITIES

_SHARE_FEATURES = {
    f"share_{category.lower()}": (column, category)
    for column, categories in (
        ("severity", SEVERITIES),
        ("attack_vector", ATTACK_VECTORS),
    )
    for category in categories
}


def build_product_profiles(cpe: DataFrame, impact: DataFrame) -> DataFrame:
    """Compute each product's severity and attack vector shares, over CVEs that have both."""
    ratings = get_current_ratings(impact, "severity", "attack_vector").dropna()
    shares = [
        (F.count_if(F.col(column) == category) / F.count("*")).alias(name)
        for name, (column, category) in _SHARE_FEATURES.items()
    ]
    product_ratings = join_skewed(get_affected_products(cpe), ratings, "cve_id")
    return product_ratings.groupBy("product").agg(F.count("*").alias("n_cves"), *shares)


def cluster_products(
    cpe: DataFrame, impact: DataFrame, k: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each product a ``cluster`` and compute its Euclidean ``distance`` to the centroid."""
    profiles, counts = materialize_with_metrics(
        build_product_profiles(cpe, impact), all=F.count("*")
    )
    if counts["all"] == 0:
        return profiles.selectExpr(
            "product", "n_cves", "0 as cluster", "0d as distance"
        )
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*_SHARE_FEATURES))
    )
    kmeans = KMeans(k=k, seed=seed, predictionCol="cluster", tol=0.005)
    clustered = kmeans.fit(features_df).transform(features_df)

    # Recompute the centroids because the model's centres lag one iteration behind its assignments.
    mean_shares = [F.avg(name).alias(f"mean_{name}") for name in _SHARE_FEATURES]
    centroids = clustered.groupBy("cluster").agg(*mean_shares)
    distance = F.sqrt(
        sum(F.pow(F.col(name) - F.col(f"mean_{name}"), 2) for name in _SHARE_FEATURES)
    )
    with_centroids = clustered.join(F.broadcast(centroids), "cluster")
    return with_centroids.select(
        "product", "n_cves", "cluster", distance.alias("distance")
    )
