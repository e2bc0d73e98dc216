"""Severity analyses: per CVE, over time, by attack vector and across CVSS versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.functions.conversions import truncate_to_month
from vulnspark.operators.joins import union_all
from vulnspark.operators.views import (
    DEFAULT_CUTOFF,
    get_current_ratings,
    get_descriptions_by_lang,
    filter_published_before,
)
from vulnspark.tables import SEVERITIES


def latest_scores(
    cves: DataFrame, impact: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Return each CVE's latest scores, last known severity and vector, and English description."""
    score_cols = ("version", "base_score", "impact_score", "exploitability_score")
    ratings = get_current_ratings(
        impact, "n_versions", *score_cols, "severity", "attack_vector"
    )
    return (
        cves.select(F.col("id").alias("cve_id"), "published_at", "vuln_status")
        .join(ratings, "cve_id", "left")
        .join(get_descriptions_by_lang(descriptions), "cve_id", "left")
        .fillna({"n_versions": 0})
    )


def compute_monthly_trend(
    cves: DataFrame, impact: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Count CVEs per publication month and severity, with rolling 12-month and cumulative totals.

    Months without CVEs are filled with zero counts.
    """
    month = truncate_to_month(F.col("published_at")).alias("month_start")
    published_cves = filter_published_before(cves, cutoff).select("cve_id", month)
    with_severity = published_cves.join(
        get_current_ratings(impact, "severity"), "cve_id", "left"
    )

    month_range = F.sequence(
        F.min("month_start"), F.max("month_start"), F.expr("interval 1 month")
    )
    date_spine = (
        published_cves.agg(month_range.alias("months"))
        .select(F.explode("months").alias("month_start"))
        .withColumn("severity", F.explode(F.lit([*SEVERITIES, "UNRATED"])))
    )
    severity_window = Window.partitionBy("severity").orderBy("month_start")
    return (
        union_all([with_severity.fillna({"severity": "UNRATED"}), date_spine])
        .groupBy("month_start", "severity")
        .agg(F.count("cve_id").alias("n_cves"))
        .withColumn(
            "n_last_12", F.sum("n_cves").over(severity_window.rowsBetween(-11, 0))
        )
        .withColumn("n_to_date", F.sum("n_cves").over(severity_window))
    )


def count_by_attack_vector(
    cves: DataFrame, impact: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Count CVEs per severity and attack vector, labelling subtotals and the total ``ALL``."""
    group_cols = ["severity", "attack_vector"]
    counts = (
        filter_published_before(cves, cutoff)
        .join(get_current_ratings(impact, *group_cols), "cve_id", "left")
        .fillna("UNKNOWN", group_cols)
        .groupBy(*group_cols)
        .count()
    )
    # Both columns have a fixed set of allowed values, so collect_list holds at most 30 groups.
    with_total = counts.agg(
        F.collect_list(F.struct(*counts.columns)).alias("cells"),
        F.sum("count").alias("total"),
    ).select(F.inline("cells"), "total")
    return (
        with_total.cube(*group_cols)
        .agg(
            F.sum("count").alias("n_cves"),
            (F.sum("count") / F.max("total")).alias("share"),
        )
        .fillna("ALL", group_cols)
    )


def compute_version_shifts(impact: DataFrame) -> DataFrame:
    """Aggregate severity and score changes between each CVE's consecutive rated CVSS versions."""
    severity = F.coalesce("base_severity", F.lit("UNKNOWN")).alias("severity")
    next_rating = F.lead("earlier").over(
        Window.partitionBy("cve_id").orderBy("version")
    )
    transition_window = Window.partitionBy(
        "from_version", "to_version", "from_severity"
    )
    return (
        impact.withColumn("earlier", F.struct("version", severity, "base_score"))
        .withColumn("later", next_rating)
        .filter(F.isnotnull("later"))
        .groupBy(
            F.col("earlier.version").alias("from_version"),
            F.col("later.version").alias("to_version"),
            F.col("earlier.severity").alias("from_severity"),
            F.col("later.severity").alias("to_severity"),
        )
        .agg(
            F.count("*").alias("n_cves"),
            (F.sum("earlier.base_score").cast("double") / F.count("*")).alias(
                "mean_from_score"
            ),
            (F.sum("later.base_score").cast("double") / F.count("*")).alias(
                "mean_to_score"
            ),
        )
        .withColumn("share", F.col("n_cves") / F.sum("n_cves").over(transition_window))
    )
