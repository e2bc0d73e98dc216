"""Plain SQL equivalents of the queries in ``loads``."""

from __future__ import annotations

from vulnspark.queries.reports_sql import REPORT_BODIES
from vulnspark.queries.shared_sql import (
    FEED_CTES,
    HEADER_COLUMNS,
    RECORD_KEY_COLUMNS,
    list_rows_sql,
    build_loaded_ctes,
    build_view_ctes,
)

CHILD_COUNTS = ", ".join(
    f"(SELECT count(*) FROM loaded_cve_{name} WHERE cve_id = loaded_cves.id) AS n_{name}"
    for name in ("impact", "description", "cpe", "references")
)

_PROCESSED_PAGES_CTES = """
    judged AS (
        SELECT run_id, start_index, reason, first_invalid, len(elements) AS n_records,
            reason IS NOT NULL OR first_invalid IS NOT NULL AS stops
        FROM pages LEFT JOIN good_pages USING (run_id, start_index) LEFT JOIN (
            SELECT run_id, start_index, min(record_pos) AS first_invalid FROM findings GROUP BY ALL
        ) USING (run_id, start_index)),
    walked AS (
        SELECT *, bool_or(stops) OVER (PARTITION BY run_id ORDER BY start_index) AS is_left
        FROM judged)"""

LOAD_FEED = f"""WITH {FEED_CTES}, {_PROCESSED_PAGES_CTES},
    reached AS (FROM valid_records JOIN walked USING (run_id, start_index) WHERE NOT is_left),
    {build_loaded_ctes("reached")}
    SELECT {HEADER_COLUMNS}, {CHILD_COUNTS} FROM loaded_cves"""

LOAD_RUN_OUTCOMES = f"""WITH {FEED_CTES}, {_PROCESSED_PAGES_CTES}
    SELECT run_id,
        coalesce(arg_min(if(reason IS NULL, 'invalid_record', 'bad_page'), start_index)
            FILTER (is_left), 'finished') AS outcome,
        min(start_index) FILTER (is_left) AS stop_index,
        arg_min_null(first_invalid, start_index) FILTER (is_left) AS stop_record_pos,
        count(*) FILTER (NOT is_left) AS pages_loaded,
        sum(if(is_left, 0, n_records))::BIGINT AS records_loaded,
        count(*) FILTER (is_left) AS pages_left
    FROM walked GROUP BY run_id"""

LOAD_FEED_WITH_QUARANTINE = f"WITH {FEED_CTES}, {build_loaded_ctes()} {list_rows_sql('loaded_', RECORD_KEY_COLUMNS)}"

RELOAD_FEED = f"""WITH {FEED_CTES}, {build_loaded_ctes()}
    SELECT table_name, cve_id, item_key,
        if(loaded_at IS NULL, held.content, sent.content) AS content,
        coalesce(_created_at, loaded_at) AS _created_at,
        coalesce(loaded_at, _modified_at) AS _modified_at
    FROM ({list_rows_sql("loaded_", "TIMESTAMP '2025-06-01' AS loaded_at")}) AS sent
        FULL JOIN ({list_rows_sql("", "_created_at, _modified_at")}) AS held
        USING (table_name, cve_id, item_key)"""

RESUME_LOAD = f"""WITH {FEED_CTES}, {build_loaded_ctes()}
    SELECT run_id, start_index,
        count(*) FILTER (table_name = 'cves') AS n_cves,
        count(*) FILTER (table_name = 'cve_impact') AS n_impact,
        count(*) FILTER (table_name = 'cve_description') AS n_description,
        count(*) FILTER (table_name = 'cve_cpe') AS n_cpe,
        count(*) FILTER (table_name = 'cve_references') AS n_references
    FROM good_pages LEFT JOIN ({list_rows_sql("loaded_", RECORD_KEY_COLUMNS)}) USING (run_id, start_index)
    GROUP BY ALL"""

FEED_TO_REPORTS = (
    f"WITH {FEED_CTES}, {build_loaded_ctes()}, {build_view_ctes('loaded_')}"
    + " UNION ALL ".join(
        f"""
    SELECT '{report}' AS report, place, {label_column} AS label, {amount_column}::DECIMAL(20,1) AS amount
    FROM ({query})"""
        for report, (query, label_column, amount_column) in REPORT_BODIES.items()
    )
)
