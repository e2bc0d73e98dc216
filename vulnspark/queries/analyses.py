"""Analytical queries on the stored tables, in addition to the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnspark.plans import estimates, links, products, severities
from vulnspark.sources.inputs import read_table, read_tables
from vulnspark.sources.outputs import write_table
from vulnspark.sources.scratch import create_scratch_path


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table that the reports are based on, with one row per CVE."""
    tables = read_tables(spark, data_dir, "cves", "cve_impact", "cve_description")
    scores = severities.latest_scores(*tables)
    return write_table(scores, create_scratch_path(spark, "tables"), "latest_scores")


def severity_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CVEs per publication month and severity."""
    return severities.compute_monthly_trend(
        *read_tables(spark, data_dir, "cves", "cve_impact")
    )


def severity_by_attack_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CVEs by severity and attack vector, with subtotals."""
    return severities.count_by_attack_vector(
        *read_tables(spark, data_dir, "cves", "cve_impact")
    )


def severity_shift_between_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how ratings change when a CVE is rated under a newer CVSS version."""
    return severities.compute_version_shifts(read_table(spark, data_dir, "cve_impact"))


def parse_cpe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct CPE URI into its fields, handling escaped characters."""
    return products.parse_cpe_uris(read_table(spark, data_dir, "cve_cpe"))


def product_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a risk profile for each vendor and product from its distinct CVEs."""
    return products.build_risk_profiles(
        *read_tables(spark, data_dir, "cves", "cve_cpe", "cve_impact")
    )


def worst_products_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each year's top 10 products by CVE count, with their prior-year count and rank."""
    return products.rank_products_per_year(
        *read_tables(spark, data_dir, "cves", "cve_cpe")
    )


def top_cves_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 10 CVEs by impact score for each vendor and product."""
    return products.rank_cves_per_product(
        *read_tables(spark, data_dir, "cves", "cve_cpe", "cve_impact")
    )


def products_affected_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products affected by the same CVEs."""
    return products.find_co_affected_products(read_table(spark, data_dir, "cve_cpe"))


def platform_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products with PageRank by how much vulnerable software runs on them."""
    return products.compute_platform_centrality(read_table(spark, data_dir, "cve_cpe"))


def reference_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reference URLs by host."""
    return links.summarize_hosts(read_table(spark, data_dir, "cve_references"))


def related_cve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CVEs into connected components linked by shared reference URLs."""
    return links.find_related_clusters(
        *read_tables(spark, data_dir, "cves", "cve_references")
    )


def resolve_duplicate_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rejected CVE to the active CVE that replaces it."""
    return links.resolve_duplicates(
        *read_tables(spark, data_dir, "cves", "cve_description")
    )


def approx_cves_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct CVEs per product."""
    return estimates.estimate_cves_per_product(read_table(spark, data_dir, "cve_cpe"))


def approx_products_per_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and use them to estimate the distinct product count per period."""
    sketches = estimates.build_monthly_product_sketches(
        *read_tables(spark, data_dir, "cves", "cve_cpe")
    )
    stored_sketches = write_table(
        sketches, create_scratch_path(spark, "tables"), "product_sketches"
    )
    return estimates.estimate_products_per_period(stored_sketches)


def approx_update_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the lag from publication to last modification, per source."""
    return estimates.estimate_update_lag_quantiles(read_table(spark, data_dir, "cves"))


def approx_worst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent products (heavy hitters) among CPE matches, in bounded memory."""
    return estimates.estimate_frequent_products(read_table(spark, data_dir, "cve_cpe"))
