"""Queries on the raw feed pages: flattening, auditing and history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnspark.plans import exposure, feed_audit, history, normalize, weaknesses
from vulnspark.sources.inputs import (
    PAGES_TABLE,
    read_table,
    read_tables,
    make_table_reader,
)
from vulnspark.sources.landing import land_pages, read_landed_pages
from vulnspark.sources.outputs import write_table
from vulnspark.sources.scratch import create_scratch_path


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a landing directory as JSON, read them back and summarize the valid ones."""
    landing_dir = create_scratch_path(spark, "landing")
    land_pages(read_table(spark, data_dir, PAGES_TABLE), landing_dir)
    return feed_audit.good_pages(read_landed_pages(spark, landing_dir))


def feed_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pages are expected for each run and which are present, failed or missing."""
    return feed_audit.compute_page_coverage(read_table(spark, data_dir, PAGES_TABLE))


def feed_bad_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages that cannot be loaded, with the failure reason."""
    return feed_audit.find_bad_pages(read_table(spark, data_dir, PAGES_TABLE))


def feed_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each record's validation rule violations, by table and column."""
    return feed_audit.find_rule_violations(read_table(spark, data_dir, PAGES_TABLE))


def feed_unrecovered_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CVEs left missing or outdated after a load because their latest record is invalid."""
    return feed_audit.find_unrecovered_cves(
        *read_tables(spark, data_dir, PAGES_TABLE, "cves")
    )


def feed_unread_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: fields and metric families that are in the feed but not loaded."""
    return feed_audit.find_unmapped_fields(read_table(spark, data_dir, PAGES_TABLE))


def normalize_cves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every record to a typed header row."""
    return normalize.headers(read_table(spark, data_dir, PAGES_TABLE))


def normalize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the descriptions of every record."""
    return normalize.descriptions(read_table(spark, data_dir, PAGES_TABLE))


def normalize_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the CVSS 2 and CVSS 3 ratings of every record to a common schema."""
    return normalize.flatten_ratings(read_table(spark, data_dir, PAGES_TABLE))


def normalize_cpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested product configurations of every record."""
    return normalize.flatten_product_matches(read_table(spark, data_dir, PAGES_TABLE))


def normalize_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the reference links of every record."""
    return normalize.links(read_table(spark, data_dir, PAGES_TABLE))


def conflicting_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the CVEs with conflicting scores for the same CVSS version."""
    return feed_audit.find_conflicting_ratings(read_table(spark, data_dir, PAGES_TABLE))


def reload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and report which rows it would insert, update or rewrite unchanged."""
    pages = read_table(spark, data_dir, PAGES_TABLE)
    return feed_audit.preview_load(pages, make_table_reader(spark, data_dir))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stale records that would overwrite a newer version of their CVE."""
    return history.find_stale_overwrites(
        *read_tables(spark, data_dir, PAGES_TABLE, "cves")
    )


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each CVE's status history as an SCD Type 2 table."""
    status_intervals = history.status_history(read_table(spark, data_dir, PAGES_TABLE))
    return write_table(
        status_intervals, create_scratch_path(spark, "tables"), "status_history"
    )


def severity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time snapshots of the severity distribution at each month end."""
    return history.compute_severity_snapshots(read_table(spark, data_dir, PAGES_TABLE))


def release_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CVEs affecting each known product release, including version range matches."""
    pages, cpe = read_tables(spark, data_dir, PAGES_TABLE, "cve_cpe")
    return exposure.compute_release_exposure(exposure.get_known_releases(cpe), pages)


def rank_weaknesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's weakness codes as a table and rank them by total score within each year."""
    pages = read_table(spark, data_dir, PAGES_TABLE)
    return weaknesses.rank_weakness_codes(
        weaknesses.backfill_weaknesses(pages, create_scratch_path(spark, "tables"))
    )
