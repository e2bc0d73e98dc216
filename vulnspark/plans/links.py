"""Analyses of CVE references: hosts, clusters of shared URLs, and duplicate CVE resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.text import extract_first_other_cve_id, host_of
from vulnspark.operators.chains import resolve_chains
from vulnspark.operators.components import connected_components, build_star_edges
from vulnspark.operators.joins import join_skewed
from vulnspark.operators.views import get_descriptions_by_lang
from vulnspark.sources.scratch import materialize


def summarize_hosts(links: DataFrame) -> DataFrame:
    """Count links and distinct URLs, CVEs and sources per host, including the null host."""
    return links.groupBy(host_of("url").alias("host")).agg(
        F.count("*").alias("n_links"),
        F.count_distinct("url").alias("n_urls"),
        F.count_distinct("cve_id").alias("n_cves"),
        F.count_distinct("source").alias("n_sources"),
    )


def find_related_clusters(cves: DataFrame, links: DataFrame) -> DataFrame:
    """Cluster CVEs by shared URLs and return each with its cluster's minimum CVE id and size."""
    edges = build_star_edges(links.selectExpr("url as group", "cve_id as node"))
    members = materialize(connected_components(edges)).withColumnRenamed(
        "node", "cve_id"
    )
    clusters = members.groupBy("component").agg(
        F.min("cve_id").alias("least_id"), F.count("*").alias("size")
    )
    return (
        cves.select(F.col("id").alias("cve_id"))
        .join(join_skewed(members, clusters, "component"), "cve_id", "left")
        .select(
            "cve_id",
            F.coalesce("least_id", "cve_id").alias("cluster_id"),
            F.coalesce("size", F.lit(1)).alias("cluster_size"),
        )
    )


def resolve_duplicates(cves: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Resolve each rejected CVE to a final id by following duplicate references in descriptions.

    The ``outcome`` is ``resolved`` if the chain ends at a non-rejected CVE, ``unknown`` if it ends
    at an id that is not stored, ``dead_end`` if it ends at a rejected CVE that references no
    other, and ``loop`` if it runs into a cycle.
    """
    is_rejected = F.col("vuln_status") == "Rejected"
    rejected = cves.filter(is_rejected).select(F.col("id").alias("cve_id"))
    target = extract_first_other_cve_id(F.col("description"), F.col("cve_id"))
    edges = materialize(
        get_descriptions_by_lang(descriptions)
        .join(rejected, "cve_id", "left_semi")
        .select(F.col("cve_id").alias("node"), target.alias("target"))
    ).filter(F.isnotnull("target"))

    is_terminal = F.isnull("target")
    paths = (
        rejected.toDF("node")
        .join(edges, "node", "left")
        .join(resolve_chains(edges), "node", "left")
        .select(
            F.col("node").alias("cve_id"),
            F.when(is_terminal, F.col("node"))
            .otherwise(F.col("end"))
            .alias("final_id"),
            F.when(is_terminal, 0).otherwise(F.col("hops")).cast("int").alias("hops"),
        )
    )
    outcome = (
        F.when(F.isnull("final_id"), "loop")
        .when(F.isnull("vuln_status"), "unknown")
        .when(is_rejected, "dead_end")
        .otherwise("resolved")
    )
    statuses = cves.select(F.col("id").alias("final_id"), "vuln_status")
    paths_with_status = join_skewed(paths, statuses, "final_id", "left")
    return paths_with_status.select(
        "cve_id", outcome.alias("outcome"), "final_id", "hops"
    )
