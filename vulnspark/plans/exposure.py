"""Match product releases to CVEs using the feed's version ranges, which the load does not store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.cpe import product_of, vendor_of, version_of, version_sort_key
from vulnspark.operators import intervals
from vulnspark.operators.joins import join_skewed
from vulnspark.operators.merge import get_latest_per_key
from vulnspark.operators.records import (
    feed_order,
    extract_items,
    get_latest_base_score,
    valid_records,
)
from vulnspark.sources.scratch import materialize_all
from vulnspark.tables import CPE

RELEASE_KEY = ("vendor", "product", "version")

# Offset per bound: the range starts or ends just after its version (1) or just before it (0).
_LOWER_BOUNDS = {"versionStartIncluding": 0, "versionStartExcluding": 1}
_UPPER_BOUNDS = {"versionEndIncluding": 1, "versionEndExcluding": 0}
_BOUNDS = (*_LOWER_BOUNDS, *_UPPER_BOUNDS)
_CONFIGURATIONS_SCHEMA = f"""array<struct<nodes: array<struct<cpeMatch: array<struct<
    matchCriteriaId: string, criteria: string, vulnerable: boolean,
    {", ".join(f"{bound}: string" for bound in _BOUNDS)}>>>>>>"""
# Sentinels that sort before and after every ``version_sort_key``.
_FIRST, _LAST = "", "~"


def get_known_releases(cpe: DataFrame) -> DataFrame:
    """Return the distinct releases with a numeric version in the stored CPE matches."""
    release_columns = [
        extract("cpe23_uri") for extract in (vendor_of, product_of, version_of)
    ]
    releases = cpe.select(*release_columns).toDF(*RELEASE_KEY).distinct()
    return releases.filter(version_sort_key(F.col("version")).isNotNull())


def compute_release_exposure(releases: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute ``n_cves`` and ``max_score`` per distinct ``vendor``, ``product`` and ``version``.

    A CVE counts once if a vulnerable match in its last valid record has an equal version, or has
    ``*`` with bounds that include the version. Non-numeric versions never match. All versions
    share one global sorted index, so a product with many versions does not become a hot key.
    """
    join_key = ["vendor", "product", "order"]
    sort_key = version_sort_key(F.col("version"))
    distinct_releases = (
        releases.select(*RELEASE_KEY).distinct().withColumn("order", sort_key)
    )
    distinct_releases, ranges = materialize_all(
        distinct_releases, _extract_affected_ranges(pages)
    )
    endpoints = ranges.select(
        "vendor", "product", F.explode(F.array("low.order", "high.order"))
    )
    version_index = intervals.with_sorted_index(
        distinct_releases.select(*join_key).union(endpoints).dropna()
    )

    for endpoint in ("low", "high"):
        indexed = join_skewed(
            ranges.withColumn("order", F.col(f"{endpoint}.order")),
            version_index,
            join_key,
        )
        ranges = indexed.withColumn(
            endpoint, F.col("number") + F.col(f"{endpoint}.after")
        ).drop("number")
    points = join_skewed(distinct_releases, version_index, join_key, "left")
    exposure = intervals.aggregate_covering_intervals(
        points, intervals.trim_overlaps(ranges, "cve_id"), "score"
    )
    return exposure.select(*RELEASE_KEY, "count", "greatest").toDF(
        *RELEASE_KEY, "n_cves", "max_score"
    )


def _extract_affected_ranges(pages: DataFrame) -> DataFrame:
    """Return ``low`` and ``high`` for each vulnerable match with a numeric or wildcard version."""
    cve = F.col("cve")
    records = valid_records(pages, configurations=_CONFIGURATIONS_SCHEMA).select(
        cve["id"].alias("cve_id"),
        feed_order().alias("sent"),
        get_latest_base_score(cve).alias("score"),
        F.filter(extract_items(CPE, cve), lambda match: match["vulnerable"]).alias(
            "matches"
        ),
    )
    matches = get_latest_per_key(records, ["cve_id"], "sent").select(
        "cve_id", "score", F.inline("matches")
    )

    def build_endpoint(sort_key: Column, offset: int) -> Column:
        return F.struct(sort_key.alias("order"), F.lit(offset).alias("after"))

    def build_endpoints(
        bounds: dict[str, int], if_absent: str, if_not_numeric: str
    ) -> list[Column]:
        def get_sort_key(bound: str) -> Column:
            fallback = F.when(F.isnull(bound), if_absent).otherwise(if_not_numeric)
            return F.coalesce(version_sort_key(F.col(bound)), fallback)

        return [
            build_endpoint(get_sort_key(bound), offset)
            for bound, offset in bounds.items()
        ]

    is_range = version_of("criteria") == "*"
    exact_version = F.col("own")
    low = F.when(
        is_range, F.greatest(*build_endpoints(_LOWER_BOUNDS, _FIRST, _LAST))
    ).otherwise(build_endpoint(exact_version, 0))
    high = F.when(
        is_range, F.least(*build_endpoints(_UPPER_BOUNDS, _LAST, _FIRST))
    ).otherwise(build_endpoint(exact_version, 1))
    return (
        matches.withColumn("own", version_sort_key(version_of("criteria")))
        .filter(is_range | exact_version.isNotNull())
        .select(
            "cve_id", "score", vendor_of("criteria"), product_of("criteria"), low, high
        )
        .toDF("cve_id", "score", "vendor", "product", "low", "high")
    )
