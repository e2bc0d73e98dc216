"""Analyses of affected products. Unlike the ``worst_products`` report, they count distinct CVEs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.cpe import NAME_FIELDS, name_fields, product_of
from vulnspark.operators.group_graph import (
    compute_in_degrees,
    filter_linked_members,
    page_rank,
)
from vulnspark.operators.joins import join_skewed
from vulnspark.operators.overlap import find_overlapping_pairs
from vulnspark.operators.ranking import top_k_per_group
from vulnspark.operators.views import (
    DEFAULT_CUTOFF,
    get_affected_products,
    get_current_ratings,
    get_product_matches,
    filter_published_before,
    get_vulnerable_matches,
)
from vulnspark.plans.reports import DEFAULT_TOP_K
from vulnspark.session import run_concurrently
from vulnspark.sources.scratch import materialize


def parse_cpe_uris(cpe: DataFrame) -> DataFrame:
    """Parse each distinct CPE URI; ``differs`` flags products that a naive split gets wrong."""
    fields = F.col("fields")
    return (
        cpe.groupBy("cpe23_uri")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("fields", name_fields(F.col("cpe23_uri")))
        .select(
            "cpe23_uri",
            "n_rows",
            fields.isNotNull().alias("well_formed"),
            *(
                fields[position].alias(name)
                for position, name in enumerate(NAME_FIELDS)
            ),
            product_of("cpe23_uri").alias("plain_product"),
        )
        .withColumn(
            "differs",
            F.col("well_formed") & (F.col("product") != F.col("plain_product")),
        )
    )


def build_risk_profiles(
    cves: DataFrame, cpe: DataFrame, impact: DataFrame, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Aggregate CVE counts, severity statistics and publication dates per vendor and product."""
    match_counts = (
        get_vulnerable_matches(cpe).groupBy("cve_id", "vendor", "product").count()
    )
    ratings = get_current_ratings(impact, "severity", "base_score")
    cve_details = filter_published_before(cves, cutoff).join(ratings, "cve_id", "left")
    mean_score = F.try_divide(F.sum("base_score").cast("double"), F.count("base_score"))
    return (
        join_skewed(match_counts, cve_details, "cve_id")
        .groupBy("vendor", "product")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_cves"),
            F.count_if(F.col("severity") == "CRITICAL").alias("n_critical"),
            mean_score.alias("mean_score"),
            F.max("base_score").alias("max_score"),
            F.min("published_at").alias("first_published_at"),
            F.max("published_at").alias("last_published_at"),
        )
    )


def rank_products_per_year(
    cves: DataFrame,
    cpe: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top products by CVE count per publication year, with prior-year count and rank.

    To avoid ranking a full year, a top product's previous rank is computed by counting the products
    that sort at or before it. Each broadcast DataFrame has at most ``k`` rows per calendar year.
    """
    affected = get_vulnerable_matches(cpe).select("cve_id", "product").distinct()
    counts = materialize(
        join_skewed(affected, filter_published_before(cves, cutoff), "cve_id")
        .groupBy(F.year("published_at").alias("year"), "product")
        .agg(F.count("*").alias("n_cves"))
    )
    top_products = (
        top_k_per_group(counts, ["year"], k, "n_cves", "product")
        .withColumnRenamed("year", "published_year")
        .withColumn("year", F.col("published_year") - 1)
    )
    previous_counts = counts.join(
        F.broadcast(top_products), ["year", "product"], "left_semi"
    )
    previous_ranks = (
        counts.toDF("year", "rival", "rival_n_cves")
        .join(F.broadcast(previous_counts), "year")
        .filter("rival_n_cves > n_cves or (rival_n_cves = n_cves and rival <= product)")
        .groupBy("year", "product", F.col("n_cves").alias("previous_n_cves"))
        .agg(F.count("*").cast("int").alias("previous_place"))
    )
    return (
        top_products.join(F.broadcast(previous_ranks), ["year", "product"], "left")
        .fillna({"previous_n_cves": 0})
        .select(
            "published_year",
            "place",
            "product",
            "n_cves",
            "previous_n_cves",
            "previous_place",
        )
    )


def rank_cves_per_product(
    cves: DataFrame,
    cpe: DataFrame,
    impact: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` CVEs per vendor and product by their latest rating's impact score."""
    scored = (
        get_current_ratings(impact, "impact_score")
        .filter(F.isnotnull("impact_score"))
        .join(filter_published_before(cves, cutoff), "cve_id", "left_semi")
    )
    affected = join_skewed(get_vulnerable_matches(cpe).distinct(), scored, "cve_id")
    ranked = top_k_per_group(
        affected, ["vendor", "product"], k, "impact_score", "cve_id"
    )
    return ranked.select("vendor", "product", "place", "cve_id", "impact_score")


def find_co_affected_products(cpe: DataFrame) -> DataFrame:
    """Find product pairs that share two or more vulnerabilities, which suggests shared code."""
    return (
        find_overlapping_pairs(get_affected_products(cpe).toDF("group", "item"))
        .withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
        .withColumn("jaccard", F.expr("n_both / (n_a + n_b - n_both)"))
    )


def compute_platform_centrality(
    cpe: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score products by how much vulnerable software runs on them, directly or transitively.

    The ``score`` is PageRank on a graph in which each CVE adds edges from its vulnerable products
    to its platforms. ``n_dependents`` is the product's in-degree.
    """
    members = filter_linked_members(
        get_product_matches(cpe)
        .filter(F.col("product") != "")
        .groupBy(F.col("cve_id").alias("group"), F.col("product").alias("node"))
        .agg(
            F.bool_or("flag_vulnerable").alias("is_source"),
            F.bool_or(~F.col("flag_vulnerable")).alias("is_target"),
        )
    )
    scores, in_degrees = run_concurrently(
        cpe.sparkSession,
        [
            lambda: page_rank(members, iterations, damping),
            lambda: materialize(compute_in_degrees(members)),
        ],
    )
    return scores.join(in_degrees, "node", "left").select(
        F.col("node").alias("product"),
        F.coalesce("in_degree", F.lit(0)).alias("n_dependents"),
        "score",
    )
