"""The five standard reports, covering CVEs published before a cutoff regardless of status."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.conversions import time_literal
from vulnspark.functions.cpe import product_of
from vulnspark.operators.joins import join_skewed, union_all
from vulnspark.operators.ranking import top_k
from vulnspark.operators.views import (
    DEFAULT_CUTOFF,
    ENGLISH,
    get_current_ratings,
    get_descriptions_by_lang,
    filter_published_before,
)
from vulnspark.tables import CPE, CVES, DESCRIPTIONS, IMPACT, SEVERITIES, Table

DEFAULT_TOP_K = 10
DEFAULT_MIN_DATE = "1970-01-01"
DEFAULT_MAX_DATE = "9999-12-31"

# Maps each score report to the column it ranks by.
SCORE_REPORTS = {
    "highest_impact": "impact_score",
    "highest_exploitability": "exploitability_score",
}
REPORT_NAMES = (
    "severity_distribution",
    "worst_products",
    *SCORE_REPORTS,
    "top_attack_vectors",
)


def severity_distribution(
    cves: DataFrame, impact: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Count CVEs per severity, ordered from least to most severe."""
    return rank_severities(count_cves_by("severity", cves, impact, cutoff))


def top_attack_vectors(
    cves: DataFrame,
    impact: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` attack vectors by CVE count."""
    counts = count_cves_by("attack_vector", cves, impact, cutoff).toDF(
        "attack_vector", "usage"
    )
    return top_k(counts, k, "usage", "attack_vector")


def worst_products(
    cves: DataFrame,
    cpe: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` product names by number of product matches."""
    return rank_products(count_matches_by_product(cves, cpe, cutoff), k)


def get_highest_scores(
    score_column: str,
    cves: DataFrame,
    impact: DataFrame,
    descriptions: DataFrame,
    min_published_at: str | None = None,
    max_published_at: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    k: int = DEFAULT_TOP_K,
    lang: str = ENGLISH,
) -> DataFrame:
    """Return the top ``k`` CVEs by ``score_column`` of their latest rating, with descriptions.

    Both bounds are inclusive and a date without a time means midnight; an unparseable bound raises
    ``ValueError``. CVEs without that score or without a description in ``lang`` are excluded.
    """
    lower = time_literal(
        DEFAULT_MIN_DATE if min_published_at is None else min_published_at
    )
    upper = time_literal(
        DEFAULT_MAX_DATE if max_published_at is None else max_published_at
    )
    in_range = cves.filter(F.col("published_at").between(lower, upper))
    candidates = get_scored_cves(
        in_range, impact, descriptions, [score_column], cutoff, lang
    )
    top_cves = top_k(
        candidates.filter(F.isnotnull(score_column)).select("cve_id", score_column),
        k,
        score_column,
        "cve_id",
    )
    # Broadcast the top k rows to avoid shuffling the description text.
    with_descriptions = get_descriptions_by_lang(descriptions, lang).join(
        F.broadcast(top_cves), "cve_id"
    )
    report = with_descriptions.select(
        "place", F.col("cve_id").alias("cve"), "description", score_column
    )
    return report.orderBy("place").limit(k)


def get_scored_cves(
    cves: DataFrame,
    impact: DataFrame,
    descriptions: DataFrame,
    score_columns: list[str],
    cutoff: str = DEFAULT_CUTOFF,
    lang: str = ENGLISH,
) -> DataFrame:
    """Return the latest scores of report candidates: CVEs with a rating and a description."""
    return (
        get_current_ratings(impact, *score_columns)
        .join(filter_published_before(cves, cutoff), "cve_id")
        .join(get_descriptions_by_lang(descriptions, lang), "cve_id", "left_semi")
    )


def count_cves_by(
    fact: str,
    cves: DataFrame,
    impact: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    also_by: Sequence[Column] = (),
) -> DataFrame:
    """Count CVEs by the ``fact`` column (``severity`` or ``attack_vector``), excluding nulls."""
    ratings = get_current_ratings(impact, fact).filter(F.isnotnull(fact))
    eligible_ratings = ratings.join(
        filter_published_before(cves, cutoff), "cve_id", "left_semi"
    )
    return eligible_ratings.groupBy(fact, *also_by).count()


def count_matches_by_product(
    cves: DataFrame,
    cpe: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    also_by: Sequence[Column] = (),
) -> DataFrame:
    """Count matches per ``product``. Each CVE without matches adds one to the null product.

    This counts matches rather than CVEs, includes platforms and aggregates across vendors.

    Matches are scanned once and pre-aggregated per CVE before any shuffle. Every eligible CVE adds
    one to the null product, and the subtotal row of a CVE with matches offsets that with -1.
    """
    eligible_cves = filter_published_before(cves, cutoff).select("cve_id")
    counts_per_cve = (
        cpe.select("cve_id", product_of("cpe23_uri").alias("product"))
        .groupingSets([["cve_id", "product"], ["cve_id"]], "cve_id", "product")
        .agg(
            F.when(F.grouping("product") == 1, -1)
            .otherwise(F.count("*"))
            .alias("count")
        )
    )
    match_counts = join_skewed(counts_per_cve, eligible_cves, "cve_id", "left_semi")
    partial_counts = union_all(
        [match_counts, eligible_cves.withColumn("count", F.lit(1))]
    )
    return (
        partial_counts.groupBy("product", *also_by)
        .agg(F.sum("count").alias("count"))
        .filter("count > 0")
    )


def rank_severities(counts: DataFrame) -> DataFrame:
    """Rank the per-severity counts in the order declared by ``SEVERITIES``."""
    sort_key = -F.array_position(F.lit(list(SEVERITIES)), F.col("severity"))
    return top_k(counts, len(SEVERITIES), sort_key, "severity")


def rank_products(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top ``k`` products by count."""
    count_column = "number_of_known_vulnerabilities"
    return top_k(
        counts.withColumnRenamed("count", count_column), k, count_column, "product"
    )


def build_all_reports(
    read_table: Callable[[Table], DataFrame],
    min_published_at: str | None = None,
    max_published_at: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
    k: int = DEFAULT_TOP_K,
) -> dict[str, DataFrame]:
    """Build the five reports, keyed by name, using a table reader such as ``Store.table``.

    The publication time range applies only to the two score reports.
    """
    cves, impact, descriptions, cpe = map(read_table, (CVES, IMPACT, DESCRIPTIONS, CPE))
    bounds = (min_published_at, max_published_at)
    return {
        "severity_distribution": severity_distribution(cves, impact, cutoff),
        "worst_products": worst_products(cves, cpe, cutoff, k),
        **{
            name: get_highest_scores(
                score_column, cves, impact, descriptions, *bounds, cutoff, k
            )
            for name, score_column in SCORE_REPORTS.items()
        },
        "top_attack_vectors": top_attack_vectors(cves, impact, cutoff, k),
    }


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union reports into one DataFrame of ``report``, ``place``, ``label`` and ``amount``."""

    def to_common_schema(name: str, report: DataFrame) -> DataFrame:
        _, label_column, *_, amount_column = report.columns
        return report.select(
            F.lit(name).alias("report"),
            "place",
            F.col(label_column).alias("label"),
            F.col(amount_column).cast("decimal(20,1)").alias("amount"),
        )

    return union_all(to_common_schema(name, report) for name, report in reports.items())
