"""Parse and validate fetched feed pages.

A page is valid if its HTTP status is 200 and its body is a single complete JSON object whose
``vulnerabilities`` field is an array.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAGE_KEY = ("run_id", "start_index")

# The subset of the feed schema that the load reads. One rating schema covers both CVSS 2 and
# CVSS 3, because the layout depends on a rating's own version, not on the array that contains it.
METRIC_FAMILIES = ("cvssMetricV2", "cvssMetricV30", "cvssMetricV31")
_RATING_SCHEMA = """struct<
    cvssData: struct<
        version: string, baseScore: double, vectorString: string, baseSeverity: string,
        accessVector: string, accessComplexity: string, authentication: string,
        attackVector: string, attackComplexity: string, privilegesRequired: string,
        confidentialityImpact: string, integrityImpact: string, availabilityImpact: string>,
    baseSeverity: string, exploitabilityScore: double, impactScore: double,
    acInsufInfo: boolean, obtainAllPrivilege: boolean, obtainUserPrivilege: boolean,
    obtainOtherPrivilege: boolean, userInteractionRequired: boolean>"""
_CPE_MATCH_SCHEMA = (
    "struct<matchCriteriaId: string, criteria: string, vulnerable: boolean>"
)
RECORD_FIELDS = {
    "id": "string",
    "published": "string",
    "lastModified": "string",
    "sourceIdentifier": "string",
    "vulnStatus": "string",
    "descriptions": "array<struct<lang: string, value: string>>",
    "metrics": "struct<"
    + ", ".join(f"{name}: array<{_RATING_SCHEMA}>" for name in METRIC_FAMILIES)
    + ">",
    "configurations": f"array<struct<nodes: array<struct<cpeMatch: array<{_CPE_MATCH_SCHEMA}>>>>>",
    "references": "array<struct<url: string, source: string>>",
}

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def build_cve_schema(
    fields: Iterable[str] = RECORD_FIELDS, **type_overrides: str
) -> str:
    """Build the DDL schema of a record's ``cve``, pruned to ``fields``; the parser skips the rest.

    ``type_overrides`` adds fields that the load does not read, or extends the types of those it does.
    """
    field_types = {name: RECORD_FIELDS[name] for name in fields} | type_overrides
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in field_types.items())
        + ">"
    )


def parse_pages(pages: DataFrame, cve: str = build_cve_schema()) -> DataFrame:
    """Add ``reason``, ``results_per_page``, ``total_results`` and ``records`` to each page.

    ``reason`` is null for a valid page and otherwise ``http_error``, ``empty_body``, ``bad_json``
    or ``no_records``. ``records`` is null for an invalid page. There is no shuffle, so this also
    works on streaming DataFrames, and duplicate pages are not removed.
    """
    # Parse inside a generator so that it is evaluated once. The optimizer would inline a plain
    # column expression into every downstream filter.
    return pages.select("*", F.inline_outer(_parse_envelope(cve))).select(
        *pages.columns,
        _rejection_reason().alias("reason"),
        F.col("resultsPerPage").alias("results_per_page"),
        F.col("totalResults").alias("total_results"),
        F.col("vulnerabilities").alias("records"),
    )


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Keep one row per page. This shuffles, so prune the pages to the required data first."""
    return pages.dropDuplicates(list(PAGE_KEY))


@cache
def _parse_envelope(cve: str) -> Column:
    """Return a one-element array with the parsed page, or null in it if the body is not an object.

    A page that matches the schema is parsed in a single pass. A page with a type mismatch is
    reparsed record by record, so that only the mismatched value becomes null.
    """
    record_schema = f"struct<cve: {cve}>"
    page_template = "struct<resultsPerPage: bigint, totalResults: bigint, vulnerabilities: array<{}>>"

    def parse_records(raw_page: Column) -> Column:
        records = F.transform(
            raw_page["vulnerabilities"], lambda text: F.from_json(text, record_schema)
        )
        return raw_page.withField("vulnerabilities", records)

    def unwrap_or_reparse(frame: Column) -> Column:
        reparsed = F.transform(
            F.array(F.from_json("body", page_template.format("string"))), parse_records
        )
        return F.when(_is_well_formed(frame), F.get(frame["content"], 0)).when(
            _is_json_object(), reparsed[0]
        )

    return F.transform(
        F.array(_parse_wrapped_json(page_template.format(record_schema))),
        unwrap_or_reparse,
    )


@cache
def _rejection_reason() -> Column:
    return (
        F.when(F.isnotnull("vulnerabilities"), None)
        .when(F.col("status_code") != 200, "http_error")
        .when(F.isnull("body") | F.col("body").rlike(r"\A[ \t\r\n]*\z"), "empty_body")
        .when(_is_json_object(), "no_records")
        .otherwise("bad_json")
    )


@cache
def _is_json_object() -> Column:
    return F.exists(F.array(_parse_wrapped_json("string")), _is_well_formed)


def _parse_wrapped_json(content_schema: str) -> Column:
    """Parse the body of a successful response if it starts like a JSON object.

    ``from_json`` ignores anything after the first JSON value, so the body is embedded in a wrapper
    object in which trailing content becomes a syntax error or a second array element. The wrapper
    ends with the body's own hash as a sentinel, so the body cannot close it early.
    """
    body_hash = F.xxhash64("body").cast("string")
    wrapped_json = F.concat(
        F.lit('{"content":['), "body", F.lit('],"end":'), body_hash, F.lit("}")
    )
    wrapper_schema = f"content array<{content_schema}>, end bigint, damaged string"
    is_candidate = (F.col("status_code") == 200) & F.col("body").rlike(
        r"\A[ \t\r\n]*\{"
    )
    return F.when(
        is_candidate, F.from_json(wrapped_json, wrapper_schema, _JSON_OPTIONS)
    )


def _is_well_formed(frame: Column) -> Column:
    hash_matches = frame["end"] == F.xxhash64("body")
    return frame["damaged"].isNull() & hash_matches & (F.size(frame["content"]) == 1)
