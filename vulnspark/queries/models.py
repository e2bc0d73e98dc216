"""Machine learning models trained on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnspark.learning import (
    product_clusters,
    product_suggestions,
    severity,
    topics,
    v3_score,
)
from vulnspark.sources.inputs import read_table, read_tables, read_descriptions
from vulnspark.sources.scratch import create_scratch_path


def predict_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a severity classifier on English descriptions to triage unrated CVEs."""
    descriptions = read_descriptions(spark, data_dir)
    impact = read_table(spark, data_dir, "cve_impact")
    return severity.train_and_predict(
        descriptions, impact, create_scratch_path(spark, "models")
    )


def predict_v3_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict CVSS 3 base scores from CVSS 2 ratings."""
    impact = read_table(spark, data_dir, "cve_impact")
    return v3_score.train_and_predict(impact, create_scratch_path(spark, "models"))


def suggest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on descriptions to suggest which product a CVE affects."""
    descriptions = read_descriptions(spark, data_dir)
    cpe = read_table(spark, data_dir, "cve_cpe")
    return product_suggestions.train_and_suggest(descriptions, cpe)


def cluster_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into eight risk profiles."""
    return product_clusters.cluster_products(
        *read_tables(spark, data_dir, "cve_cpe", "cve_impact")
    )


def description_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 50
) -> DataFrame:
    """Assign each CVE a weakness topic, with that topic's count and share in the CVE's year."""
    cves = read_table(spark, data_dir, "cves")
    descriptions = read_descriptions(spark, data_dir)
    return topics.with_yearly_shares(
        topics.discover_cve_topics(cves, descriptions, n_topics)
    )
