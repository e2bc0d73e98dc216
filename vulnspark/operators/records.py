"""Validate feed records and flatten them into rows of the five tables.

Each record is validated as a whole while still nested, so validation needs no shuffle. Duplicate
keys are resolved by feed order: ``run_id``, ``start_index``, ``record_pos`` and then the
position within the record.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import cache, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.conversions import convert
from vulnspark.functions.rules import breaks_a_rule, broken_rules
from vulnspark.operators.merge import get_latest_per_key
from vulnspark.operators.pages import (
    METRIC_FAMILIES,
    PAGE_KEY,
    build_cve_schema,
    parse_pages,
)
from vulnspark.sources.store import ORIGIN
from vulnspark.tables import (
    ALL_TABLES,
    CPE,
    CVES,
    DESCRIPTIONS,
    IMPACT,
    REFERENCES,
    Table,
)

RECORD_KEY = (*PAGE_KEY, "record_pos")


class _TableSource(NamedTuple):
    """A table's source mapping: extractors for a record's item array and each item's columns."""

    items: Callable[[Column], Column]
    values: Callable[[Column], dict[str, Column]]


def _field_mapper(**fields: str) -> Callable[[Column], dict[str, Column]]:
    return lambda item: {column: item[field] for column, field in fields.items()}


def _extract_ratings(cve: Column) -> Column:
    families = F.array(*(cve["metrics"][family] for family in METRIC_FAMILIES))
    return F.flatten(F.array_compact(families))


def _extract_rating_values(rating: Column) -> dict[str, Column]:
    data = rating["cvssData"]
    is_version_2 = data["version"] == "2.0"

    def select_by_version(v2_value: Column, v3_plus_value: Column | None) -> Column:
        return F.when(is_version_2, v2_value).otherwise(v3_plus_value)

    return {
        "version": data["version"],
        "base_score": data["baseScore"],
        "base_severity": select_by_version(
            rating["baseSeverity"], data["baseSeverity"]
        ),
        "vector_string": data["vectorString"],
        "access_vector": select_by_version(data["accessVector"], data["attackVector"]),
        "access_complexity": select_by_version(
            data["accessComplexity"], data["attackComplexity"]
        ),
        "authentication": select_by_version(
            data["authentication"], data["privilegesRequired"]
        ),
        "confidentiality_impact": data["confidentialityImpact"],
        "integrity_impact": data["integrityImpact"],
        "availability_impact": data["availabilityImpact"],
        "exploitability_score": rating["exploitabilityScore"],
        "impact_score": rating["impactScore"],
        "ac_insuf_info": select_by_version(rating["acInsufInfo"], None),
        "obtain_all_privilege": rating["obtainAllPrivilege"],
        "obtain_user_privilege": rating["obtainUserPrivilege"],
        "obtain_other_privilege": rating["obtainOtherPrivilege"],
        "user_interaction_required": rating["userInteractionRequired"],
    }


def _extract_cpe_matches(cve: Column) -> Column:
    nodes = F.flatten(F.array_compact(cve["configurations"]["nodes"]))
    return F.flatten(F.array_compact(nodes["cpeMatch"]))


_TABLE_SOURCES = {
    CVES: _TableSource(
        F.array,
        _field_mapper(
            published_at="published",
            last_modified_at="lastModified",
            source_identifier="sourceIdentifier",
            vuln_status="vulnStatus",
        ),
    ),
    IMPACT: _TableSource(_extract_ratings, _extract_rating_values),
    DESCRIPTIONS: _TableSource(
        lambda cve: cve["descriptions"], _field_mapper(lang="lang", value="value")
    ),
    CPE: _TableSource(
        _extract_cpe_matches,
        _field_mapper(
            match_criteria_id="matchCriteriaId",
            flag_vulnerable="vulnerable",
            cpe23_uri="criteria",
        ),
    ),
    REFERENCES: _TableSource(
        lambda cve: cve["references"], _field_mapper(url="url", source="source")
    ),
}


def extract_items(table: Table, cve: Column) -> Column:
    """Return the array of a record's items for a table, in feed order; may be null."""
    return _TABLE_SOURCES[table].items(cve)


def extract_raw_values(table: Table, cve: Column, item: Column) -> dict[str, Column]:
    """Map a table's column names to one item's raw values, before type conversion."""
    return {table.cve_column: cve["id"], **_TABLE_SOURCES[table].values(item)}


@cache
def typed_columns(table: Table) -> tuple[Column, ...]:
    """Build a table's data columns from ``owner`` and ``item``, converted to their stored types."""
    raw = extract_raw_values(table, F.col("owner"), F.col("item"))
    return tuple(
        convert(field, raw[field.name]).alias(field.name) for field in table.fields
    )


def deduplicate_items(table: Table, cve: Column, *columns: str) -> Column:
    """Deduplicate a record's items for a child table, keeping the last per natural key.

    Returns an array of structs with the given columns, sorted by key.
    """

    def build_entry(item: Column, position: Column) -> Column:
        raw = extract_raw_values(table, cve, item)
        key, *values = (
            convert(table.field(name), raw[name]) for name in (table.key[1], *columns)
        )
        row = F.struct(*(value.alias(name) for name, value in zip(columns, values)))
        return F.struct(key.alias("key"), position.alias("position"), row.alias("row"))

    def keep_last_per_key(entries: Column) -> Column:
        last_entries = F.filter(
            entries, lambda e, i: ~e["key"].eqNullSafe(F.get(entries, i + 1)["key"])
        )
        return last_entries["row"]

    # Bind the sorted entries to a lambda variable via a one-element array so the sort runs once.
    entries = F.sort_array(F.transform(extract_items(table, cve), build_entry))
    return F.transform(F.array(entries), keep_last_per_key)[0]


def get_latest_base_score(cve: Column) -> Column:
    """Return the base score of the last rating of the highest CVSS version, or null if unrated."""
    return F.try_element_at(deduplicate_items(IMPACT, cve, "base_score"), F.lit(-1))[
        "base_score"
    ]


def feed_order() -> Column:
    """Return a struct that sorts records in feed order."""
    return F.struct(*RECORD_KEY)


def is_valid_record(cve: Column) -> Column:
    """Check that all of a record's rows pass validation, including superseded duplicates."""

    def has_invalid_row(table: Table) -> Column:
        has_violation = F.exists(
            extract_items(table, cve),
            lambda item: breaks_a_rule(table, extract_raw_values(table, cve, item)),
        )
        return has_violation.eqNullSafe(True)

    return ~reduce(operator.or_, map(has_invalid_row, ALL_TABLES))


def explode_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode each page's ``records`` into one row per record, with ``record_pos`` and ``cve``."""
    records = F.posexplode("records.cve").alias("record_pos", "cve")
    return parsed_pages.select("*", records).drop("records", "body")


def validate_feed(pages: DataFrame, **type_overrides: str) -> DataFrame:
    """Parse pages into one row per record, with a ``valid`` flag.

    A page without records yields one row with a null ``record_pos``. Only bad pages keep their
    ``body``. The result has everything a load needs from its pages. ``type_overrides`` are passed
    to ``build_cve_schema``.
    """
    return (
        parse_pages(pages, build_cve_schema(**type_overrides))
        .withColumn("body", F.when(F.col("records").isNull(), F.col("body")))
        .select("*", F.posexplode_outer("records.cve").alias("record_pos", "cve"))
        .withColumn("valid", _verdict())
        .drop("records", "results_per_page", "total_results")
    )


def valid_records(pages: DataFrame, **type_overrides: str) -> DataFrame:
    """Return the valid records of good pages. Duplicate pages yield duplicate records."""
    validated = validate_feed(pages, **type_overrides)
    return validated.filter("valid").drop("valid", "reason", "body", "status_code")


def with_parent_cve(records: DataFrame) -> DataFrame:
    """Add ``owner``, a struct of just the CVE id, so exploded rows need not carry the full record."""
    return records.withColumn("owner", F.struct("cve.id"))


def extract_table_rows(records: DataFrame, table: Table) -> DataFrame:
    """Explode records into typed rows for a table, each with its ``item_pos``."""
    items = F.posexplode(extract_items(table, F.col("cve"))).alias("item_pos", "item")
    exploded = with_parent_cve(records).select("*", items)
    return exploded.select("*", *typed_columns(table)).drop("cve", "owner", "item")


def get_latest_rows(records: DataFrame, table: Table) -> DataFrame:
    """Return a table's last row in feed order per natural key, with its source record's key."""
    rows = extract_table_rows(records, table).select(
        *table.columns, feed_order().alias(ORIGIN), "item_pos"
    )
    return get_latest_per_key(rows, table.key, F.struct(ORIGIN, "item_pos")).drop(
        "item_pos"
    )


def last_records(records: DataFrame, *fields: str) -> DataFrame:
    """Return each CVE's last record in feed order, projected to its id and the given fields."""
    cve = F.struct(*(F.col("cve")[name].alias(name) for name in ("id", *fields)))
    projected = records.select(
        F.col("cve.id").alias("_id"), *RECORD_KEY, cve.alias("cve")
    )
    return get_latest_per_key(projected, ["_id"], feed_order()).drop("_id")


@cache
def record_violations() -> Column:
    """Collect the ``broken_rules`` of every row of the record in column ``cve`` into one array."""
    cve = F.col("cve")

    def get_table_violations(table: Table) -> Column:
        row_violations = F.transform(
            extract_items(table, cve),
            lambda item: broken_rules(table, extract_raw_values(table, cve, item)),
        )
        return F.flatten(row_violations)

    return F.flatten(F.array_compact(F.array(*map(get_table_violations, ALL_TABLES))))


@cache
def _verdict() -> Column:
    return F.when(F.isnotnull("record_pos"), is_valid_record(F.col("cve")))
