"""Plain SQL equivalents of the queries in ``quality``."""

from __future__ import annotations

from vulnspark.queries.shared_sql import STAGED_CTES

_WITH_FINDINGS = f"""WITH {STAGED_CTES},
    verdicts AS (
        SELECT 'staged_cves' AS table_name, seq, id AS cve_id, broken FROM checked_cves
        UNION ALL SELECT 'staged_impact', seq, cve_id, broken FROM checked_impact
        UNION ALL SELECT 'staged_cpe', seq, cve_id, broken FROM checked_cpe),
    as_sent AS (
        SELECT 'staged_cves' AS table_name, seq, to_json(staged_cves) AS sent FROM staged_cves
        UNION SELECT 'staged_impact', seq, to_json(staged_impact) FROM staged_impact
        UNION SELECT 'staged_cpe', seq, to_json(staged_cpe) FROM staged_cpe),
    findings AS (
        SELECT *, sent->>column_name AS bad_value
        FROM (SELECT *, unnest(broken, recursive := true) FROM verdicts)
            JOIN as_sent USING (table_name, seq))"""

CHECK_NOT_NULL = f"""{_WITH_FINDINGS}
    SELECT table_name, seq, column_name, cve_id FROM findings WHERE rule = 'required'"""

CHECK_ENUM = f"""{_WITH_FINDINGS}
    SELECT table_name, seq, column_name, bad_value FROM findings WHERE rule = 'domain'"""

CHECK_LENGTH = f"""{_WITH_FINDINGS}
    SELECT table_name, seq, column_name, bad_value, length(bad_value)::INT AS n_chars,
        if(column_name = 'match_criteria_id', 50, 20) AS max_chars
    FROM findings WHERE rule = 'length'"""

CHECK_CONVERSIONS = f"""{_WITH_FINDINGS}
    SELECT table_name, seq, column_name,
        CASE WHEN column_name NOT LIKE '%score' THEN bad_value END AS bad_text,
        CASE WHEN column_name LIKE '%score' THEN bad_value::DOUBLE END AS bad_number
    FROM findings WHERE rule = 'conversion'"""

CHECK_UNIQUE = f"""WITH {STAGED_CTES},
    keys AS (
        SELECT 'cves' AS table_name, id AS cve_id, '' AS item_key, seq FROM checked_cves
        UNION ALL SELECT 'cves', id, '', NULL FROM cves
        UNION ALL SELECT 'cve_impact', cve_id, version::VARCHAR, seq FROM checked_impact
        UNION ALL SELECT 'cve_impact', cve_id, version::VARCHAR, NULL FROM cve_impact
        UNION ALL SELECT 'cve_cpe', cve_id, match_criteria_id, seq FROM checked_cpe
        UNION ALL SELECT 'cve_cpe', cve_id, match_criteria_id, NULL FROM cve_cpe)
    SELECT table_name, cve_id, item_key, count(*) - count(seq) AS n_stored, count(seq) AS n_staged
    FROM keys WHERE cve_id IS NOT NULL AND item_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

CHECK_FOREIGN_KEY = f"""WITH {STAGED_CTES},
    children AS (
        SELECT 'staged_impact' AS table_name, seq, cve_id FROM checked_impact
        UNION ALL SELECT 'staged_cpe', seq, cve_id FROM checked_cpe)
    SELECT *,
        if(cve_id IN (SELECT id FROM checked_cves), 'parent_invalid', 'parent_absent') AS reason
    FROM children
    WHERE cve_id IS NOT NULL
        AND cve_id NOT IN (SELECT id FROM cves UNION SELECT id FROM checked_cves WHERE broken = [])
"""


def _vector_check_sql(column: str, metric_expr: str, allowed_values: str) -> str:
    return f"""
    SELECT cve_id, version, '{column}' AS column_name, {column} AS stored_value,
        [word FOR word IN split('{allowed_values}', ' ') IF pieces = [{metric_expr} || ':' || word[1]]][1]
            AS implied_value
    FROM (SELECT *,
        [piece FOR piece IN split(vector_string, '/') IF starts_with(piece, {metric_expr} || ':')]
            AS pieces FROM cve_impact)"""


_IMPACT_LEVELS = "COMPLETE NONE PARTIAL HIGH LOW"

CHECK_VECTOR_STRINGS = f"""FROM (
    {_vector_check_sql("access_vector", "'AV'", "ADJACENT_NETWORK LOCAL NETWORK PHYSICAL")}
    UNION ALL {_vector_check_sql("access_complexity", "'AC'", "LOW MEDIUM HIGH")}
    UNION ALL
    {_vector_check_sql("authentication", "if(version = 2, 'Au', 'PR')", "MULTIPLE HIGH NONE SINGLE LOW")}
    UNION ALL {_vector_check_sql("confidentiality_impact", "'C'", _IMPACT_LEVELS)}
    UNION ALL {_vector_check_sql("integrity_impact", "'I'", _IMPACT_LEVELS)}
    UNION ALL {_vector_check_sql("availability_impact", "'A'", _IMPACT_LEVELS)})
    WHERE stored_value IS DISTINCT FROM implied_value"""

_VECTOR_METRIC_CODES = ", ".join(
    f"""[piece[{len(metric) + 2}:] FOR piece IN split(vector_string, '/')
        IF starts_with(piece, '{metric}:')] AS {metric}"""
    for metric in ("AV", "AC", "PR", "UI", "S", "C", "I", "A")
)
_IMPACT_COMPLEMENT = " * ".join(
    f"(1 - CASE {metric} WHEN ['H'] THEN 0.56 WHEN ['L'] THEN 0.22 WHEN ['N'] THEN 0 END::DOUBLE)"
    for metric in "CIA"
)

CHECK_BASE_SCORES = f"""
    WITH terms AS (
        SELECT cve_id, version, base_score, 1 - {_IMPACT_COMPLEMENT} AS x,
            CASE S WHEN ['C'] THEN true WHEN ['U'] THEN false END AS changed,
            8.22::DOUBLE
                * CASE AV WHEN ['N'] THEN 0.85 WHEN ['A'] THEN 0.62 WHEN ['L'] THEN 0.55
                    WHEN ['P'] THEN 0.2 END
                * CASE AC WHEN ['L'] THEN 0.77 WHEN ['H'] THEN 0.44 END
                * CASE PR WHEN ['N'] THEN 0.85 WHEN ['L'] THEN if(changed, 0.68, 0.62)
                    WHEN ['H'] THEN if(changed, 0.5, 0.27) END
                * CASE UI WHEN ['N'] THEN 0.85 WHEN ['R'] THEN 0.62 END AS ease,
            if(changed, 7.52 * (x - 0.029) - 3.25 * pow(x - 0.02, 15), 6.42 * x) AS impact
        FROM (SELECT *, {_VECTOR_METRIC_CODES} FROM cve_impact WHERE version IN (3.0, 3.1)))
    SELECT cve_id, version, base_score,
        CASE WHEN changed IS NULL OR impact + ease IS NULL THEN NULL WHEN impact <= 0 THEN 0
            ELSE ceil(round(least((impact + ease) * if(changed, 1.08, 1), 10) * 1e5) / 1e4) / 10
            END::DECIMAL(3,1) AS computed_score,
        computed_score = base_score AS agrees
    FROM terms"""

COMPLETENESS_BY_SOURCE = """
    SELECT source_identifier, count(*) AS n_cves,
        count(*) FILTER (NOT rated) AS n_without_metrics,
        count(*) FILTER (NOT described) AS n_without_english,
        count(*) FILTER (NOT placed) AS n_without_products,
        count(*) FILTER (NOT linked) AS n_without_links,
        count(*) FILTER (rated AND described AND placed AND linked) AS n_complete,
        n_complete / n_cves AS complete_share
    FROM (
        SELECT source_identifier, id IN (SELECT cve_id FROM cve_impact) AS rated,
            id IN (SELECT cve_id FROM cve_description WHERE lang = 'en') AS described,
            id IN (SELECT cve_id FROM cve_cpe) AS placed,
            id IN (SELECT cve_id FROM cve_references) AS linked
        FROM cves)
    GROUP BY source_identifier"""
