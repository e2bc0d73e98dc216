"""Common views over the stored tables, shared by most analyses.

A CVE can be rated under several CVSS versions. Here "newest" and "latest" mean the highest
version, not the most recent in time. Scores come from the newest rating even if they are null
there. Severity and attack vector fall back to the newest non-null value.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.conversions import time_literal
from vulnspark.functions.cpe import product_of, vendor_of

DEFAULT_CUTOFF = "2024-05-01"
ENGLISH = "en"

_COALESCED_COLUMNS = {"severity": "base_severity", "attack_vector": "access_vector"}


def filter_published_before(cves: DataFrame, cutoff: str | datetime) -> DataFrame:
    """Return ``cve_id`` and ``published_at`` of the CVEs published strictly before ``cutoff``."""
    filtered = cves.filter(F.col("published_at") < time_literal(cutoff))
    return filtered.select(F.col("id").alias("cve_id"), "published_at")


def newest(column: str) -> Column:
    """Aggregate a column to its value in the highest CVSS version, even if that is null."""
    return F.max_by(column, "version")


def latest_non_null(column: str) -> Column:
    """Aggregate a column to its value in the highest CVSS version where it is not null."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("version")))


def get_current_ratings(impact: DataFrame, *columns: str) -> DataFrame:
    """Return one row per rated CVE with the requested columns.

    Each is ``severity``, ``attack_vector``, ``n_versions`` or a column of the newest rating.
    """

    def build_aggregate(name: str) -> Column:
        if name == "n_versions":
            return F.count("*")
        return (
            latest_non_null(_COALESCED_COLUMNS[name])
            if name in _COALESCED_COLUMNS
            else newest(name)
        )

    return impact.groupBy("cve_id").agg(
        *(build_aggregate(name).alias(name) for name in columns)
    )


def get_descriptions_by_lang(descriptions: DataFrame, lang: str = ENGLISH) -> DataFrame:
    """Return ``cve_id`` and ``description`` for one language code, matched exactly."""
    filtered = descriptions.filter(F.col("lang") == lang)
    return filtered.select("cve_id", F.col("value").alias("description"))


def get_product_matches(cpe: DataFrame) -> DataFrame:
    """Return ``cve_id``, ``vendor``, ``product`` and ``flag_vulnerable`` for every CPE match."""
    vendor = vendor_of("cpe23_uri")
    product = product_of("cpe23_uri")
    return cpe.select(
        "cve_id", vendor.alias("vendor"), product.alias("product"), "flag_vulnerable"
    )


def get_vulnerable_matches(cpe: DataFrame) -> DataFrame:
    """Filter ``get_product_matches`` to vulnerable matches, excluding platform-only ones."""
    return get_product_matches(cpe).filter("flag_vulnerable").drop("flag_vulnerable")


def get_affected_products(cpe: DataFrame) -> DataFrame:
    """Return distinct pairs of ``cve_id`` and non-empty vulnerable ``product``, ignoring vendor."""
    return (
        get_vulnerable_matches(cpe)
        .filter(F.col("product") != "")
        .select("cve_id", "product")
        .distinct()
    )
