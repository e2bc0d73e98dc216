"""Data quality checks on the staged batches and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnspark.plans import quality
from vulnspark.sources.inputs import read_table, make_table_reader
from vulnspark.tables import ALL_TABLES, STAGED_TARGETS


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every missing required value in the staged batches."""
    return quality.find_missing_values(_read_staged_tables(spark, data_dir))


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged value that violates its column's enum constraint."""
    return quality.find_enum_violations(_read_staged_tables(spark, data_dir))


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged ID that exceeds its column's maximum length."""
    return quality.find_length_violations(_read_staged_tables(spark, data_dir))


def check_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every staged timestamp, version or score that fails type conversion."""
    return quality.find_failed_conversions(_read_staged_tables(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that a plain insert of the staged batches would duplicate."""
    return quality.find_duplicate_keys(
        _read_staged_tables(spark, data_dir), make_table_reader(spark, data_dir)
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged child rows with neither a stored nor a valid staged parent CVE."""
    staged_tables = _read_staged_tables(spark, data_dir)
    staged_cves = staged_tables.pop("staged_cves")
    return quality.find_orphans(
        staged_tables, staged_cves, read_table(spark, data_dir, "cves")
    )


def check_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per rule, duplicate keys and orphan rows in the stored tables."""
    return quality.audit_tables(make_table_reader(spark, data_dir))


def check_vector_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored ratings whose columns do not match their CVSS vector string."""
    return quality.find_vector_mismatches(read_table(spark, data_dir, "cve_impact"))


def check_base_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every stored CVSS 3 base score from its vector string."""
    return quality.recompute_base_scores(read_table(spark, data_dir, "cve_impact"))


def completeness_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CVEs per source that lack metrics, an English description, products or links."""
    return quality.completeness_by_source(
        *map(make_table_reader(spark, data_dir), ALL_TABLES)
    )


def _read_staged_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in STAGED_TARGETS}
