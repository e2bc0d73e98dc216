"""Plain SQL that computes the final results of the ``streams`` queries over the complete tables."""

from __future__ import annotations

from vulnspark.queries.loads_sql import CHILD_COUNTS
from vulnspark.queries.reports_sql import REPORT_BODIES
from vulnspark.queries.shared_sql import (
    FEED_CTES,
    HEADER_COLUMNS,
    RECORD_KEY_COLUMNS,
    STAGED_CTES,
    build_loaded_ctes,
    build_view_ctes,
)
from vulnspark.queries.writes_sql import WRITABLE_PREDICATE, sequential_upsert_sql

_RELOADED_CTES = ", ".join(
    f"""reloaded_{table} AS (
        FROM loaded_{table}
        UNION ALL BY NAME FROM {table} ANTI JOIN loaded_{table} USING ({key}))"""
    for table, key in {
        "cves": "id",
        "cve_impact": "cve_id, version",
        "cve_description": "cve_id, lang",
        "cve_cpe": "cve_id, match_criteria_id",
    }.items()
)
_WITH_RELOADED = f"WITH {FEED_CTES}, {build_loaded_ctes()}, {_RELOADED_CTES}, {build_view_ctes('reloaded_')}"

STREAM_INGEST = f"""WITH {FEED_CTES}, {build_loaded_ctes()}, {build_view_ctes("loaded_")}
    SELECT {HEADER_COLUMNS}, {CHILD_COUNTS}, base_score FROM loaded_cves LEFT JOIN rated USING (cve_id)"""

STREAM_UPSERT_IMPACT = f"""WITH {STAGED_CTES}
    SELECT cve_id, version, base_score, base_severity, vector_string, access_vector,
        exploitability_score, impact_score, seq, _modified_at
    FROM {sequential_upsert_sql("cve_impact", f"checked_impact WHERE {WRITABLE_PREDICATE}", "cve_id, version")}"""

STREAM_SEVERITY_DISTRIBUTION = f"""{_WITH_RELOADED}
    SELECT severity, count FROM ({REPORT_BODIES["severity_distribution"][0]})"""

STREAM_WORST_PRODUCTS = _WITH_RELOADED + REPORT_BODIES["worst_products"][0]

STREAM_FEED_HEALTH = f"""WITH {FEED_CTES}
    SELECT fetched_at::DATE AS fetch_day, count(*) AS n_pages, count(reason) AS n_bad_pages,
        coalesce(sum(n_sent), 0)::BIGINT AS n_records,
        coalesce(sum(n_invalid), 0)::BIGINT AS n_invalid_records, max(fetched_at) AS last_fetched_at
    FROM pages
        LEFT JOIN (SELECT run_id, start_index, count(*) AS n_sent FROM records GROUP BY ALL)
            USING (run_id, start_index)
        LEFT JOIN (SELECT run_id, start_index, count(DISTINCT record_pos) AS n_invalid
            FROM findings GROUP BY ALL) USING (run_id, start_index)
    GROUP BY fetch_day"""

STREAM_NEW_REVISIONS = f"""WITH {FEED_CTES}
    SELECT DISTINCT cve_id, sent.last_modified_at, held.id IS NULL AS is_new_cve
    FROM valid_records AS sent LEFT JOIN cves AS held ON held.id = sent.id
    WHERE held.id IS NULL OR held.last_modified_at < sent.last_modified_at"""

STREAM_CRITICAL_ALERTS = f"""WITH {FEED_CTES}, {build_view_ctes()},
    kept_ratings AS (
        FROM sent_cve_impact SEMI JOIN valid_records USING ({RECORD_KEY_COLUMNS})
        QUALIFY item_pos = max(item_pos) OVER (PARTITION BY {RECORD_KEY_COLUMNS}, version)),
    critical AS (
        SELECT {RECORD_KEY_COLUMNS} FROM kept_ratings GROUP BY ALL
        HAVING arg_max(base_severity, version) = 'CRITICAL'),
    kept_matches AS (
        FROM sent_cve_cpe SEMI JOIN critical USING ({RECORD_KEY_COLUMNS})
        QUALIFY item_pos = max(item_pos) OVER (PARTITION BY {RECORD_KEY_COLUMNS}, match_criteria_id))
    SELECT DISTINCT cve_id, split_part(cpe23_uri, ':', 4) AS vendor,
        split_part(cpe23_uri, ':', 5) AS product, severity AS stored_severity
    FROM kept_matches LEFT JOIN rated USING (cve_id)
    WHERE flag_vulnerable AND severity IS DISTINCT FROM 'CRITICAL'"""

STREAM_CVE_LOOKUPS = """
    SELECT request_day, (row_number() OVER (
        PARTITION BY request_day ORDER BY n_lookups DESC, id NULLS LAST))::INT AS place,
        id AS cve_id, vuln_status, n_lookups
    FROM (
        SELECT requested_at::DATE AS request_day, id, vuln_status,
            count(DISTINCT request_id) AS n_lookups
        FROM api_requests LEFT JOIN cves ON id = cve_id WHERE endpoint = 'cve' GROUP BY ALL)
    QUALIFY place <= 10"""

STREAM_HOLD_ORPHANS = f"""WITH {STAGED_CTES},
    headers AS (
        SELECT id AS cve_id, min(staged_at) AS first_staged_at
        FROM checked_cves WHERE broken = [] GROUP BY id)
    SELECT seq, cve_id, match_criteria_id,
        CASE WHEN id IS NOT NULL THEN 'stored_parent' WHEN first_staged_at IS NULL THEN 'waiting'
            ELSE 'staged_parent' END AS state,
        CASE state WHEN 'stored_parent' THEN staged_at
            WHEN 'staged_parent' THEN greatest(staged_at, first_staged_at) END AS released_at
    FROM checked_cpe LEFT JOIN headers USING (cve_id) LEFT JOIN cves ON id = cve_id
    WHERE broken = []"""
