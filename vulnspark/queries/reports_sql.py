"""Plain SQL equivalents of the queries in ``reports``."""

from __future__ import annotations

from vulnspark.queries.shared_sql import (
    HEADER_COLUMNS,
    SEVERITY_ORDER,
    as_time,
    build_view_ctes,
)


def _highest_scores_sql(
    score_column: str, start_date: str = "1970-01-01", end_date: str = "9999-12-31"
) -> str:
    return f"""
    SELECT (row_number() OVER (ORDER BY {score_column} DESC, cve_id))::INT AS place,
        cve_id AS cve, description, {score_column}
    FROM covered JOIN rated USING (cve_id) JOIN english USING (cve_id)
    WHERE {score_column} IS NOT NULL AND published_at BETWEEN TIMESTAMP '{start_date}' AND TIMESTAMP '{end_date}'
    QUALIFY place <= 10"""


# Report name -> (query over the shared view CTEs, label column, amount column).
REPORT_BODIES = {
    "severity_distribution": (
        f"""
        SELECT (rank() OVER (ORDER BY list_position({SEVERITY_ORDER}, severity)))::INT AS place,
            severity, count(*) AS count
        FROM covered JOIN rated USING (cve_id) WHERE severity IS NOT NULL GROUP BY severity""",
        "severity",
        "count",
    ),
    "worst_products": (
        """
        SELECT (row_number() OVER (ORDER BY count(*) DESC, product NULLS LAST))::INT AS place,
            product, count(*) AS number_of_known_vulnerabilities
        FROM covered LEFT JOIN matches USING (cve_id) GROUP BY product QUALIFY place <= 10""",
        "product",
        "number_of_known_vulnerabilities",
    ),
    "highest_impact": (_highest_scores_sql("impact_score"), "cve", "impact_score"),
    "highest_exploitability": (
        _highest_scores_sql("exploitability_score"),
        "cve",
        "exploitability_score",
    ),
    "top_attack_vectors": (
        """
        SELECT (row_number() OVER (ORDER BY count(*) DESC, attack_vector))::INT AS place,
            attack_vector, count(*) AS usage
        FROM covered JOIN rated USING (cve_id) WHERE attack_vector IS NOT NULL
        GROUP BY attack_vector QUALIFY place <= 10""",
        "attack_vector",
        "usage",
    ),
}

_WITH_VIEWS = f"WITH {build_view_ctes()}"

SEVERITY_DISTRIBUTION = _WITH_VIEWS + REPORT_BODIES["severity_distribution"][0]
WORST_PRODUCTS = _WITH_VIEWS + REPORT_BODIES["worst_products"][0]
TOP_ATTACK_VECTORS = _WITH_VIEWS + REPORT_BODIES["top_attack_vectors"][0]
HIGHEST_IMPACT = _WITH_VIEWS + _highest_scores_sql("impact_score")
HIGHEST_EXPLOITABILITY = _WITH_VIEWS + _highest_scores_sql("exploitability_score")
HIGHEST_IMPACT_IN_RANGE = _WITH_VIEWS + _highest_scores_sql(
    "impact_score", "2020-01-01", "2022-12-31"
)
HIGHEST_EXPLOITABILITY_IN_RANGE = _WITH_VIEWS + _highest_scores_sql(
    "exploitability_score", "2020-01-01", "2022-12-31"
)

CVE_DETAILS = """
    SELECT DISTINCT request_id, cve_id, id IS NOT NULL AS found,
        published_at, last_modified_at, source_identifier, vuln_status
    FROM api_requests LEFT JOIN cves ON id = cve_id WHERE endpoint = 'cve'"""

TOP_SCORES_PER_REQUEST = f"""{_WITH_VIEWS},
    asked AS (
        SELECT DISTINCT request_id, endpoint,
            {as_time("coalesce(min_published_at, '1970-01-01')")} AS low,
            {as_time("coalesce(max_published_at, '9999-12-31')")} AS high
        FROM api_requests WHERE endpoint IN ('highest_impact', 'highest_exploitability')),
    candidates AS (FROM covered JOIN rated USING (cve_id) SEMI JOIN english USING (cve_id)),
    lines AS (
        SELECT request_id, cve_id AS cve,
            if(endpoint = 'highest_impact', impact_score, exploitability_score) AS score,
            row_number() OVER (PARTITION BY request_id ORDER BY score DESC, cve_id) AS place
        FROM asked JOIN candidates ON published_at BETWEEN low AND high
        WHERE score IS NOT NULL QUALIFY place <= 10)
    SELECT request_id, coalesce(place, 0)::INT AS place,
        CASE WHEN low IS NULL OR high IS NULL THEN 'error' WHEN cve IS NULL THEN 'empty'
            ELSE 'ok' END AS outcome,
        cve, score
    FROM asked LEFT JOIN lines USING (request_id)"""

SEARCH_DESCRIPTIONS = f"""{_WITH_VIEWS},
    words AS (
        SELECT cve_id, lower(unnest(regexp_extract_all(description, '[A-Za-z0-9]+'))) AS word
        FROM english)
    SELECT cve_id, published_at, severity, count(*) AS n_hits
    FROM words JOIN cves ON id = cve_id LEFT JOIN rated USING (cve_id)
    WHERE word IN ('sql', 'injection') GROUP BY ALL HAVING count(DISTINCT word) = 2"""

# Report name -> {public field name: JSON type}.
_EXPORT_FIELD_TYPES = {
    "severity_distribution": {"severity": "string", "count": "number"},
    "worst_products": {
        "product": "string",
        "number_of_known_vulnerabilities": "number",
    },
    "highest_impact": dict.fromkeys(("cve", "Description", "Impact_score"), "string"),
    "highest_exploitability": dict.fromkeys(
        ("cve", "description", "exploitability_score"), "string"
    ),
    "top_attack_vectors": {"attack_vector": "string", "Usage": "number"},
}

EXPORT_REPORTS_JSON = _WITH_VIEWS + " UNION ALL ".join(
    f"""
    SELECT '{report}' AS report, place, '{field}' AS field,
        if({field} IS NULL, 'null', '{json_type}') AS json_type, {field}::VARCHAR AS content
    FROM ({REPORT_BODIES[report][0]})"""
    for report, fields in _EXPORT_FIELD_TYPES.items()
    for field, json_type in fields.items()
)

EXPORT_CVE_DETAILS_JSON = """
    SELECT id AS cve_id, strftime(published_at, '%Y-%m-%dT%H:%M:%S.%g') AS published_at,
        strftime(last_modified_at, '%Y-%m-%dT%H:%M:%S.%g') AS last_modified_at,
        source_identifier, vuln_status
    FROM cves"""


def _nested_array_sql(table: str, *fields: str) -> str:
    return f"""coalesce((SELECT list(struct_pack({", ".join(fields)}) ORDER BY {fields[0]})
        FROM {table} WHERE cve_id = cves.id), [])"""


EXPORT_CVE_DOCUMENTS = f"""
    SELECT {HEADER_COLUMNS},
        {_nested_array_sql("cve_impact", "version", "base_score", "base_severity", "vector_string")}
            AS metrics,
        {_nested_array_sql("cve_description", "lang", "value")} AS descriptions,
        {_nested_array_sql("cve_cpe", "match_criteria_id", "flag_vulnerable", "cpe23_uri")} AS products,
        {_nested_array_sql("cve_references", "url", "source")} AS links
    FROM cves"""
