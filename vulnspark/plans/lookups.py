"""Single-CVE lookups, description search and batch processing of request logs."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.conversions import to_utc_time
from vulnspark.functions.text import count_word
from vulnspark.operators.joins import join_skewed
from vulnspark.operators.range_top_k import top_k_per_range
from vulnspark.operators.ranking import top_k_per_group
from vulnspark.operators.views import (
    DEFAULT_CUTOFF,
    ENGLISH,
    get_current_ratings,
    get_descriptions_by_lang,
)
from vulnspark.plans.reports import (
    DEFAULT_MIN_DATE,
    DEFAULT_MAX_DATE,
    DEFAULT_TOP_K,
    SCORE_REPORTS,
    get_scored_cves,
)
from vulnspark.tables import CVES


def lookup_cve(cves: DataFrame, cve_id: str) -> DataFrame:
    """Return the header row of the CVE with exactly this id, or no rows if it is not found."""
    return _select_headers(cves.filter(F.col("id") == cve_id))


def filter_lookup_requests(requests: DataFrame) -> DataFrame:
    """Filter a request log or stream to CVE lookups, without deduplicating."""
    lookups = requests.filter(F.col("endpoint") == "cve")
    return lookups.select("request_id", "requested_at", "cve_id")


def resolve_lookups(lookups: DataFrame, cves: DataFrame) -> DataFrame:
    """Enrich each lookup with a ``found`` flag and its CVE's header columns, null if unmatched."""
    joined = join_skewed(lookups, _select_headers(cves), "cve_id", "left")
    is_found = F.isnotnull("published_at").alias("found")
    return joined.select(*lookups.columns, is_found, *CVES.value_columns)


def rank_daily_lookups(
    resolved_lookups: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank the most requested CVEs per day. A day's failed lookups are grouped under a null id."""
    counts = resolved_lookups.groupBy(
        F.col("requested_at").cast("date").alias("request_day"),
        F.when(F.col("found"), F.col("cve_id")).alias("cve_id"),
        "vuln_status",
    ).agg(F.count("*").alias("n_lookups"))
    ranked = top_k_per_group(counts, ["request_day"], k, "n_lookups", "cve_id")
    return ranked.select("request_day", "place", "cve_id", "vuln_status", "n_lookups")


def resolve_score_requests(
    requests: DataFrame,
    cves: DataFrame,
    impact: DataFrame,
    descriptions: DataFrame,
    cutoff: str = DEFAULT_CUTOFF,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the score report rows for each request, restricted to that request's date range.

    A request with an unparseable bound gets a single row with the outcome ``error``. A request
    that matches no CVE gets a single row with the outcome ``empty``.
    """
    score_requests = (
        requests.filter(F.col("endpoint").isin(*SCORE_REPORTS))
        .select(
            "request_id",
            "endpoint",
            to_utc_time(F.coalesce("min_published_at", F.lit(DEFAULT_MIN_DATE))).alias(
                "lower"
            ),
            to_utc_time(F.coalesce("max_published_at", F.lit(DEFAULT_MAX_DATE))).alias(
                "upper"
            ),
        )
        .distinct()
    )
    candidates = (
        get_scored_cves(
            cves, impact, descriptions, list(SCORE_REPORTS.values()), cutoff
        )
        .withColumnsRenamed(
            {score: endpoint for endpoint, score in SCORE_REPORTS.items()}
        )
        .unpivot(["cve_id", "published_at"], list(SCORE_REPORTS), "endpoint", "score")
        .filter(F.isnotnull("score"))
    )
    ranked = top_k_per_range(
        candidates, score_requests, ["endpoint"], "published_at", k, "score", "cve_id"
    )
    outcome = (
        F.when(F.isnull("lower") | F.isnull("upper"), "error")
        .when(F.isnull("place"), "empty")
        .otherwise("ok")
    )
    return join_skewed(
        score_requests, ranked, ["endpoint", "lower", "upper"], "left"
    ).select(
        "request_id",
        F.coalesce("place", F.lit(0)).alias("place"),
        outcome.alias("outcome"),
        F.col("cve_id").alias("cve"),
        "score",
    )


def search_descriptions(
    words: Iterable[str],
    cves: DataFrame,
    descriptions: DataFrame,
    impact: DataFrame,
    lang: str = ENGLISH,
) -> DataFrame:
    """Return the CVEs whose description contains all the words, with severity and hit count."""
    counts = [
        count_word("description", word)
        for word in sorted({word.lower() for word in words})
    ]
    if not counts:
        raise ValueError("give at least one word to search for")
    hits = (
        get_descriptions_by_lang(descriptions, lang)
        .filter(reduce(operator.and_, (count > 0 for count in counts)))
        .select("cve_id", reduce(operator.add, counts).cast("bigint").alias("n_hits"))
    )
    return (
        hits.join(_select_headers(cves), "cve_id")
        .join(get_current_ratings(impact, "severity"), "cve_id", "left")
        .select("cve_id", "published_at", "severity", "n_hits")
    )


def _select_headers(cves: DataFrame) -> DataFrame:
    return cves.select(F.col("id").alias("cve_id"), *CVES.value_columns)
