"""Flatten the raw feed into rows without validating it.

Invalid records and duplicate keys are preserved, and every row includes its position in the feed.
Only duplicate pages are dropped. Each function parses only the fields that it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.operators.pages import (
    PAGE_KEY,
    build_cve_schema,
    parse_pages,
    deduplicate_pages,
)
from vulnspark.operators.records import (
    RECORD_KEY,
    explode_records,
    extract_table_rows,
    typed_columns,
    with_parent_cve,
)
from vulnspark.tables import CPE, CVES, DESCRIPTIONS, IMPACT, REFERENCES


def headers(pages: DataFrame) -> DataFrame:
    """Return one typed header row per record."""
    records = _parse_records(
        pages, "published", "lastModified", "sourceIdentifier", "vulnStatus"
    )
    return extract_table_rows(records, CVES).drop("item_pos")


def descriptions(pages: DataFrame) -> DataFrame:
    """Return one row per description, for all languages."""
    return extract_table_rows(_parse_records(pages, "descriptions"), DESCRIPTIONS)


def flatten_ratings(pages: DataFrame) -> DataFrame:
    """Return one row per CVSS 2 or CVSS 3 rating, in a common schema."""
    return extract_table_rows(_parse_records(pages, "metrics"), IMPACT)


def links(pages: DataFrame) -> DataFrame:
    """Return one row per reference link."""
    return extract_table_rows(_parse_records(pages, "references"), REFERENCES)


def flatten_product_matches(pages: DataFrame) -> DataFrame:
    """Return one row per product match, with its positions in the three nested arrays."""
    position_columns = (*RECORD_KEY, "config_pos", "node_pos", "match_pos")
    return (
        with_parent_cve(_parse_records(pages, "configurations"))
        .select(
            "*", F.posexplode("cve.configurations").alias("config_pos", "configuration")
        )
        .select("*", F.posexplode("configuration.nodes").alias("node_pos", "node"))
        .select("*", F.posexplode("node.cpeMatch").alias("match_pos", "item"))
        .select(*position_columns, *typed_columns(CPE))
        .select(
            *position_columns,
            "cve_id",
            "match_criteria_id",
            "cpe23_uri",
            "flag_vulnerable",
        )
    )


def _parse_records(pages: DataFrame, *fields: str) -> DataFrame:
    parsed = parse_pages(pages, build_cve_schema(["id", *fields])).select(
        *PAGE_KEY, "records"
    )
    return explode_records(deduplicate_pages(parsed))
