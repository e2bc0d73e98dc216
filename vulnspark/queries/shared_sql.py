"""Shared DuckDB SQL fragments for the plain SQL equivalents of the queries.

The validation rules are deliberately duplicated here rather than derived from ``tables``, so
that a test comparing the two can catch a mistake in either.
"""

from __future__ import annotations

SEVERITY_ORDER = "['NONE', 'LOW', 'MEDIUM', 'HIGH', 'CRITICAL']"
HEADER_COLUMNS = "id, published_at, last_modified_at, source_identifier, vuln_status"
RECORD_KEY_COLUMNS = "run_id, start_index, record_pos"
RECORD_ORDER_DESC = "run_id DESC, start_index DESC, record_pos DESC"
RATING_DETAIL_COLUMNS = """
    access_vector, access_complexity, authentication, confidentiality_impact, integrity_impact,
    availability_impact, exploitability_score, impact_score, ac_insuf_info, obtain_all_privilege,
    obtain_user_privilege, obtain_other_privilege, user_interaction_required"""
RATING_COLUMNS = f"cve_id, version, base_score, base_severity, vector_string, {RATING_DETAIL_COLUMNS}"

_HOUR_MINUTE_PATTERN = r"([01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\d{{4}}-\d\d-\d\d([T ]{_HOUR_MINUTE_PATTERN}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{_HOUR_MINUTE_PATTERN})?)?"


def as_time(text: str) -> str:
    """Build SQL that parses a string as a UTC timestamp, yielding null if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '{_TIMESTAMP_PATTERN}') AND {text} NOT LIKE '0000%' THEN
        try_cast(regexp_replace({text}, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - to_minutes(CASE WHEN regexp_matches({text}, '[+-]\d\d:\d\d$')
            THEN if(({text})[-6] = '-', -1, 1) * (({text})[-5:-4]::INT * 60 + ({text})[-2:]::INT)
            ELSE 0 END) END"""


def _as_version(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d(\.\d0*)?') THEN {text}[:3]::DECIMAL(2,1) END"


def _as_score(number: str) -> str:
    rounded = f"round(try_cast({number}::VARCHAR AS DECIMAL(38,20)), 1)"
    return f"CASE WHEN abs({rounded}) < 100 THEN {rounded}::DECIMAL(3,1) END"


_SCORE_COLUMNS = ("base_score", "exploitability_score", "impact_score")
_CONVERSIONS = {
    "cves": {"published_at": as_time, "last_modified_at": as_time},
    "cve_impact": {"version": _as_version, **dict.fromkeys(_SCORE_COLUMNS, _as_score)},
}
_REQUIRED_COLUMNS = {
    "cves": "id published_at last_modified_at source_identifier vuln_status",
    "cve_impact": "cve_id version base_score vector_string",
    "cve_description": "cve_id lang value",
    "cve_cpe": "cve_id match_criteria_id flag_vulnerable cpe23_uri",
    "cve_references": "cve_id url",
}
_MAX_LENGTHS = {"id": 20, "cve_id": 20, "match_criteria_id": 50}
# Allowed values for the enum columns.
_IMPACT_LEVELS = "['COMPLETE', 'NONE', 'PARTIAL', 'HIGH', 'LOW']"
_ALLOWED_VALUES = {
    "cves": {
        "vuln_status": """['Analyzed', 'Awaiting Analysis', 'Modified', 'Received', 'Rejected',
            'Undergoing Analysis']"""
    },
    "cve_impact": {
        "base_severity": SEVERITY_ORDER,
        "access_vector": "['ADJACENT_NETWORK', 'LOCAL', 'NETWORK', 'PHYSICAL']",
        "access_complexity": "['LOW', 'MEDIUM', 'HIGH']",
        "authentication": "['MULTIPLE', 'HIGH', 'NONE', 'SINGLE', 'LOW']",
        "confidentiality_impact": _IMPACT_LEVELS,
        "integrity_impact": _IMPACT_LEVELS,
        "availability_impact": _IMPACT_LEVELS,
    },
}


def validate_rows_sql(table: str, raw_rows: str, typed: bool = False) -> str:
    """Build SQL that casts a table's raw rows and lists each row's violations in ``broken``."""
    required = _REQUIRED_COLUMNS[table].split()
    casts = {} if typed else _CONVERSIONS.get(table, {})
    domains = _ALLOWED_VALUES.get(table, {})

    def is_missing(column: str) -> str:
        if column not in _SCORE_COLUMNS:
            return f"{column} IS NULL"
        # Avoid isnan(): DuckDB can constant-fold it to false from Parquet min/max statistics.
        return f"coalesce({column}::VARCHAR LIKE '%nan', true)"

    checks = [
        *((c, "required", is_missing(c)) for c in required),
        *(
            (c, "length", f"length({c}) > {_MAX_LENGTHS[c]}")
            for c in required
            if c in _MAX_LENGTHS
        ),
        *(
            (c, "conversion", f"NOT {is_missing(c)} AND {cast(c)} IS NULL")
            for c, cast in casts.items()
        ),
        *(
            (c, "domain", f"NOT list_contains({allowed}, {c})")
            for c, allowed in domains.items()
        ),
    ]
    violation_exprs = ",\n".join(
        f"CASE WHEN {condition} THEN {{column_name: '{column}', rule: '{rule}'}} END"
        for column, rule, condition in checks
    )
    cast_exprs = ", ".join(
        f"{cast(column)} AS {column}" for column, cast in casts.items()
    )
    return f"""SELECT * {f"REPLACE ({cast_exprs})" if cast_exprs else ""},
        [finding FOR finding IN [{violation_exprs}] IF finding IS NOT NULL] AS broken FROM {raw_rows}"""


def build_view_ctes(prefix: str = "") -> str:
    """Build the shared view CTEs over the stored tables whose names start with ``prefix``."""
    return f"""
    covered AS (
        SELECT id AS cve_id, published_at FROM {prefix}cves WHERE published_at < '2024-05-01'),
    rated AS (
        SELECT cve_id, count(*) AS n_versions, max(version) AS version,
            arg_max_null(base_score, version) AS base_score,
            arg_max_null(impact_score, version) AS impact_score,
            arg_max_null(exploitability_score, version) AS exploitability_score,
            arg_max(base_severity, version) AS severity,
            arg_max(access_vector, version) AS attack_vector
        FROM {prefix}cve_impact GROUP BY cve_id),
    english AS (
        SELECT cve_id, value AS description FROM {prefix}cve_description WHERE lang = 'en'),
    matches AS (
        SELECT cve_id, flag_vulnerable, split_part(cpe23_uri, ':', 4) AS vendor,
            split_part(cpe23_uri, ':', 5) AS product
        FROM {prefix}cve_cpe)"""


def list_rows_sql(
    prefix: str,
    shared_columns: str,
    rating: str = "vector_string",
    match: str = "flag_vulnerable",
) -> str:
    """Build SQL that unions the five tables, selecting each row's key, content and shared columns."""
    return f"""
    SELECT 'cves' AS table_name, id AS cve_id, '' AS item_key, vuln_status AS content, {shared_columns}
        FROM {prefix}cves
    UNION ALL SELECT 'cve_impact', cve_id, version::VARCHAR, {rating}::VARCHAR, {shared_columns}
        FROM {prefix}cve_impact
    UNION ALL SELECT 'cve_description', cve_id, lang, value, {shared_columns} FROM {prefix}cve_description
    UNION ALL SELECT 'cve_cpe', cve_id, match_criteria_id, {match}::VARCHAR, {shared_columns}
        FROM {prefix}cve_cpe
    UNION ALL SELECT 'cve_references', cve_id, url, source, {shared_columns} FROM {prefix}cve_references"""


def _posexplode_sql(
    relation: str, array_expr: str, item_alias: str = "item", position: str = "item_pos"
) -> str:
    return f"""(SELECT * EXCLUDE (elements), unnest(elements) AS {item_alias},
        (generate_subscripts(elements, 1) - 1)::INT AS {position}
        FROM (SELECT *, {array_expr} AS elements FROM {relation}))"""


_METRIC_FAMILIES = ", ".join(
    f"cve->'$.metrics.cvssMetric{version}[*]'" for version in ("V2", "V30", "V31")
)
_CONFIGURATIONS = _posexplode_sql(
    "records", "cve->'$.configurations[*]'", "configuration", "config_pos"
)
_NODES = _posexplode_sql(
    _CONFIGURATIONS, "configuration->'$.nodes[*]'", "node", "node_pos"
)

# Defines ``pages``, ``records``, ``valid_records`` and one ``sent_*`` CTE per table, which holds
# the rows of all records, valid or not.
FEED_CTES = rf"""
    pages AS MATERIALIZED (
        SELECT *, CASE
            WHEN status_code <> 200 THEN 'http_error'
            WHEN regexp_full_match(coalesce(body, ''), '[ \t\r\n]*') THEN 'empty_body'
            WHEN NOT json_valid(body) THEN 'bad_json'
            -- DuckDB lets NaN and Infinity pass outside strings, which JSON does not.
            WHEN regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '', 'g'), '(?i)nan|inf')
                THEN 'bad_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
            WHEN json_type(body, '$.vulnerabilities') IS DISTINCT FROM 'ARRAY' THEN 'no_records'
            END AS reason
        FROM (SELECT DISTINCT * FROM feed_pages)),
    good_pages AS MATERIALIZED (
        SELECT run_id, start_index, fetched_at, body->'$.vulnerabilities[*]' AS elements,
            (body->>'resultsPerPage')::BIGINT AS results_per_page,
            (body->>'totalResults')::BIGINT AS total_results
        FROM pages WHERE reason IS NULL),
    records AS MATERIALIZED (
        SELECT *, cve->>'id' AS cve_id FROM (
            SELECT run_id, start_index, (generate_subscripts(elements, 1) - 1)::INT AS record_pos,
                fetched_at, unnest(elements)->'cve' AS cve
            FROM good_pages)),
    raw_cves AS (
        SELECT {RECORD_KEY_COLUMNS}, fetched_at, 0 AS item_pos, cve_id, cve_id AS id,
            cve->>'published' AS published_at, cve->>'lastModified' AS last_modified_at,
            cve->>'sourceIdentifier' AS source_identifier, cve->>'vulnStatus' AS vuln_status
        FROM records),
    raw_cve_impact AS (
        SELECT {RECORD_KEY_COLUMNS}, fetched_at, item_pos, cve_id, d->>'version' AS version,
            (d->>'baseScore')::DOUBLE AS base_score,
            if(v2, item->>'baseSeverity', d->>'baseSeverity') AS base_severity,
            d->>'vectorString' AS vector_string,
            if(v2, d->>'accessVector', d->>'attackVector') AS access_vector,
            if(v2, d->>'accessComplexity', d->>'attackComplexity') AS access_complexity,
            if(v2, d->>'authentication', d->>'privilegesRequired') AS authentication,
            d->>'confidentialityImpact' AS confidentiality_impact,
            d->>'integrityImpact' AS integrity_impact,
            d->>'availabilityImpact' AS availability_impact,
            (item->>'exploitabilityScore')::DOUBLE AS exploitability_score,
            (item->>'impactScore')::DOUBLE AS impact_score,
            if(v2, (item->>'acInsufInfo')::BOOLEAN, NULL) AS ac_insuf_info,
            (item->>'obtainAllPrivilege')::BOOLEAN AS obtain_all_privilege,
            (item->>'obtainUserPrivilege')::BOOLEAN AS obtain_user_privilege,
            (item->>'obtainOtherPrivilege')::BOOLEAN AS obtain_other_privilege,
            (item->>'userInteractionRequired')::BOOLEAN AS user_interaction_required
        FROM (SELECT *, item->'cvssData' AS d, (item->>'$.cvssData.version') = '2.0' AS v2
            FROM {_posexplode_sql("records", f"list_concat({_METRIC_FAMILIES})")})),
    raw_cve_description AS (
        SELECT {RECORD_KEY_COLUMNS}, item_pos, cve_id, item->>'lang' AS lang, item->>'value' AS value
        FROM {_posexplode_sql("records", "cve->'$.descriptions[*]'")}),
    raw_cve_cpe AS (
        SELECT {RECORD_KEY_COLUMNS}, config_pos, node_pos, match_pos,
            [config_pos, node_pos, match_pos] AS item_pos, cve_id,
            item->>'matchCriteriaId' AS match_criteria_id, item->>'criteria' AS cpe23_uri,
            (item->>'vulnerable')::BOOLEAN AS flag_vulnerable
        FROM {_posexplode_sql(_NODES, "node->'$.cpeMatch[*]'", position="match_pos")}),
    raw_cve_references AS (
        SELECT {RECORD_KEY_COLUMNS}, item_pos, cve_id, item->>'url' AS url, item->>'source' AS source
        FROM {_posexplode_sql("records", "cve->'$.references[*]'")}),
    {", ".join(f"sent_{t} AS MATERIALIZED ({validate_rows_sql(t, f'raw_{t}')})" for t in _REQUIRED_COLUMNS)},
    findings AS (
        SELECT table_name, cve_id, {RECORD_KEY_COLUMNS}, unnest(broken, recursive := true)
        FROM ({list_rows_sql("sent_", f"{RECORD_KEY_COLUMNS}, broken")})),
    valid_records AS MATERIALIZED (SELECT * FROM sent_cves ANTI JOIN findings USING ({RECORD_KEY_COLUMNS})),
    last_records AS (
        SELECT * FROM valid_records
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY {RECORD_ORDER_DESC}) = 1)"""

ITEM_KEYS = dict(
    zip(_REQUIRED_COLUMNS, ("id", "version", "lang", "match_criteria_id", "url"))
)


def build_loaded_ctes(records: str = "valid_records") -> str:
    """Build ``loaded_*`` CTEs for the five tables after loading ``records`` into an empty store."""
    return ", ".join(
        f"""loaded_{table} AS (
            SELECT * FROM sent_{table} SEMI JOIN {records} USING ({RECORD_KEY_COLUMNS})
            QUALIFY row_number() OVER (
                PARTITION BY cve_id, {item_key} ORDER BY {RECORD_ORDER_DESC}, item_pos DESC) = 1)"""
        for table, item_key in ITEM_KEYS.items()
    )


# The staged inputs, deduplicated, cast and validated.
STAGED_CTES = f"""
    checked_cves AS ({validate_rows_sql("cves", "(SELECT DISTINCT * FROM staged_cves)")}),
    checked_impact AS ({validate_rows_sql("cve_impact", "(SELECT DISTINCT * FROM staged_impact)")}),
    checked_cpe AS ({validate_rows_sql("cve_cpe", "(SELECT DISTINCT * FROM staged_cpe)")})"""
