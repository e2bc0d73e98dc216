"""Standard reports, lookups and their JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnspark.plans import exports, lookups, reports
from vulnspark.sources.inputs import (
    REQUESTS_TABLE,
    read_table,
    read_tables,
    make_table_reader,
)
from vulnspark.sources.scratch import create_scratch_path

PUBLISHED_RANGE = ("2020-01-01", "2022-12-31")
SEARCHED_WORDS = ("sql", "injection")

_SCORE_INPUTS = ("cves", "cve_impact", "cve_description")


def severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count CVEs per severity, using each CVE's highest CVSS version with a non-null severity."""
    return reports.severity_distribution(
        *read_tables(spark, data_dir, "cves", "cve_impact")
    )


def worst_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten product names with the most CPE matches."""
    return reports.worst_products(*read_tables(spark, data_dir, "cves", "cve_cpe"))


def top_attack_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attack vectors by CVE count."""
    return reports.top_attack_vectors(
        *read_tables(spark, data_dir, "cves", "cve_impact")
    )


def highest_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten CVEs with the highest impact score."""
    return reports.get_highest_scores(
        "impact_score", *read_tables(spark, data_dir, *_SCORE_INPUTS)
    )


def highest_impact_in_range(
    spark: SparkSession,
    data_dir: str,
    min_published_at: str | None = PUBLISHED_RANGE[0],
    max_published_at: str | None = PUBLISHED_RANGE[1],
) -> DataFrame:
    """List the ten CVEs with the highest impact score within a publication date range."""
    tables = read_tables(spark, data_dir, *_SCORE_INPUTS)
    return reports.get_highest_scores(
        "impact_score", *tables, min_published_at, max_published_at
    )


def highest_exploitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten CVEs with the highest exploitability score."""
    tables = read_tables(spark, data_dir, *_SCORE_INPUTS)
    return reports.get_highest_scores("exploitability_score", *tables)


def highest_exploitability_in_range(
    spark: SparkSession,
    data_dir: str,
    min_published_at: str | None = PUBLISHED_RANGE[0],
    max_published_at: str | None = PUBLISHED_RANGE[1],
) -> DataFrame:
    """List the ten CVEs with the highest exploitability score within a publication date range."""
    tables = read_tables(spark, data_dir, *_SCORE_INPUTS)
    bounds = (min_published_at, max_published_at)
    return reports.get_highest_scores("exploitability_score", *tables, *bounds)


def cve_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every logged lookup request to its stored CVE header, or flag it as not found."""
    requests, cves = read_tables(spark, data_dir, REQUESTS_TABLE, "cves")
    lookup_requests = (
        lookups.filter_lookup_requests(requests).drop("requested_at").distinct()
    )
    return lookups.resolve_lookups(lookup_requests, cves)


def top_scores_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all logged requests for the two score reports, each with its own date range."""
    return lookups.resolve_score_requests(
        *read_tables(spark, data_dir, REQUESTS_TABLE, *_SCORE_INPUTS)
    )


def search_descriptions(
    spark: SparkSession, data_dir: str, words: tuple[str, ...] = SEARCHED_WORDS
) -> DataFrame:
    """Find the CVEs whose English description contains all the given words."""
    tables = read_tables(spark, data_dir, "cves", "cve_description", "cve_impact")
    return lookups.search_descriptions(words, *tables)


def export_reports_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five reports as JSON documents and list the fields written."""
    output_dir = create_scratch_path(spark, "export")
    exports.export_reports(
        spark, reports.build_all_reports(make_table_reader(spark, data_dir)), output_dir
    )
    return exports.read_report_fields(spark, output_dir)


def export_cve_details_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the JSON lookup response for every stored CVE."""
    output_dir = create_scratch_path(spark, "export")
    exports.export_details(read_table(spark, data_dir, "cves"), output_dir)
    return exports.read_details(spark, output_dir)


def export_cve_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five tables as one nested JSON document per CVE."""
    output_dir = create_scratch_path(spark, "export")
    exports.export_documents(
        exports.build_cve_documents(make_table_reader(spark, data_dir)), output_dir
    )
    return exports.read_documents(spark, output_dir)
