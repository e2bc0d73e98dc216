"""Plain SQL equivalents of the queries in ``writes``."""

from __future__ import annotations

from vulnspark.queries.shared_sql import (
    FEED_CTES,
    HEADER_COLUMNS,
    ITEM_KEYS,
    RATING_COLUMNS,
    RATING_DETAIL_COLUMNS,
    RECORD_KEY_COLUMNS,
    STAGED_CTES,
    validate_rows_sql,
    list_rows_sql,
)

WRITABLE_PREDICATE = "broken = [] AND cve_id IN (SELECT id FROM cves)"


def sequential_upsert_sql(target: str, source: str, key: str) -> str:
    """Return SQL for the result of upserting ``source`` rows into ``target`` in ``seq`` order."""
    return f"""(
    SELECT * REPLACE (first_value(_created_at) OVER (
        PARTITION BY {key} ORDER BY seq NULLS FIRST) AS _created_at)
    FROM (FROM {target} UNION ALL BY NAME
        SELECT *, staged_at AS _created_at, staged_at AS _modified_at FROM {source})
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC NULLS LAST) = 1)"""


DEDUPE_LAST_WINS = """
    SELECT cve_id, match_criteria_id, seq, staged_at, flag_vulnerable, cpe23_uri,
        count(*) OVER same_key AS n_rows
    FROM (SELECT DISTINCT * FROM staged_cpe)
    WHERE cve_id IS NOT NULL AND match_criteria_id IS NOT NULL
    WINDOW same_key AS (PARTITION BY cve_id, match_criteria_id)
    QUALIFY seq = max(seq) OVER same_key"""

UPSERT_CVES = f"""WITH {STAGED_CTES}
    SELECT {HEADER_COLUMNS}, _created_at, _modified_at
    FROM {sequential_upsert_sql("cves", "checked_cves WHERE broken = []", "id")}"""

UPSERT_IMPACT = f"""WITH {STAGED_CTES}
    SELECT {RATING_COLUMNS}, _created_at, _modified_at
    FROM {sequential_upsert_sql("cve_impact", f"checked_impact WHERE {WRITABLE_PREDICATE}", "cve_id, version")}"""

UPSERT_CPE = f"""WITH {STAGED_CTES}
    SELECT coalesce(held.id::VARCHAR,
            sha256(concat_ws(':', length(cve_id), cve_id, match_criteria_id))[:32]) AS id,
        cve_id, match_criteria_id, merged.flag_vulnerable, merged.cpe23_uri,
        merged._created_at, merged._modified_at
    FROM {sequential_upsert_sql("cve_cpe", f"checked_cpe WHERE {WRITABLE_PREDICATE}", "cve_id, match_criteria_id")}
        AS merged LEFT JOIN cve_cpe AS held USING (cve_id, match_criteria_id)"""

UPSERT_PARTIAL_COLUMNS = f"""WITH {STAGED_CTES},
    rescored AS (
        FROM checked_impact WHERE cve_id IN (SELECT id FROM cves) AND NOT list_has_any(
            [finding.column_name FOR finding IN broken],
            ['cve_id', 'version', 'base_score', 'base_severity', 'vector_string'])),
    merged AS (
        SELECT * EXCLUDE ({RATING_DETAIL_COLUMNS})
        FROM {sequential_upsert_sql("cve_impact", "rescored", "cve_id, version")})
    SELECT {RATING_COLUMNS}, _created_at, _modified_at
    FROM merged LEFT JOIN (SELECT cve_id, version, {RATING_DETAIL_COLUMNS} FROM cve_impact)
        USING (cve_id, version)"""

UPSERT_IF_NEWER = f"""WITH {STAGED_CTES}
    SELECT {HEADER_COLUMNS},
        CASE WHEN seq IS NULL THEN 'kept' WHEN id IN (SELECT id FROM cves) THEN 'updated'
            ELSE 'inserted' END AS action,
        seq, coalesce(staged_at, _modified_at) AS _modified_at
    FROM (FROM cves UNION ALL BY NAME FROM checked_cves WHERE broken = [])
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY last_modified_at DESC, seq NULLS FIRST) = 1"""

_WRITABLE_AFTER_MERGE_PREDICATE = (
    "broken = [] AND cve_id IN (SELECT id FROM merged_cves)"
)

UPSERT_ALL_STAGED = f"""WITH {STAGED_CTES},
    merged_cves AS {sequential_upsert_sql("cves", "checked_cves WHERE broken = []", "id")},
    merged_cve_impact AS
        {sequential_upsert_sql("cve_impact", f"checked_impact WHERE {_WRITABLE_AFTER_MERGE_PREDICATE}", "cve_id, version")},
    merged_cve_cpe AS
        {sequential_upsert_sql("cve_cpe", f"checked_cpe WHERE {_WRITABLE_AFTER_MERGE_PREDICATE}", "cve_id, match_criteria_id")},
    merged_cve_description AS (FROM cve_description WHERE false),
    merged_cve_references AS (FROM cve_references WHERE false)
    {list_rows_sql("merged_", "_created_at, _modified_at")}"""

APPEND_ROWS = f"""WITH {STAGED_CTES}
    SELECT seq, cve_id, match_criteria_id, CASE
        WHEN broken <> [] THEN 'invalid'
        WHEN cve_id NOT IN (SELECT id FROM cves) THEN 'orphan'
        WHEN held.id IS NOT NULL THEN 'duplicate'
        WHEN seq > min(seq) FILTER (broken = []) OVER (PARTITION BY cve_id, match_criteria_id)
            THEN 'duplicate'
        ELSE 'appended' END AS outcome
    FROM checked_cpe LEFT JOIN cve_cpe AS held USING (cve_id, match_criteria_id)"""

CASCADE_DELETE = f"""
    SELECT * EXCLUDE (content) FROM ({list_rows_sql("", "_modified_at")})
    WHERE cve_id NOT IN (SELECT id FROM cves WHERE vuln_status = 'Rejected')"""

PRUNE_STALE_CHILDREN = f"""WITH {FEED_CTES},
    still_listed AS (FROM ({list_rows_sql("sent_", RECORD_KEY_COLUMNS)}) SEMI JOIN last_records USING ({RECORD_KEY_COLUMNS}))
    SELECT table_name, cve_id, item_key, try_cast(row_id AS BIGINT) AS id, run_id
    FROM ({list_rows_sql("", "id::VARCHAR AS row_id")}) JOIN last_records USING (cve_id)
        ANTI JOIN still_listed USING (table_name, cve_id, item_key)"""

DATABASE_ROUNDTRIP = list_rows_sql(
    "", "_modified_at", rating="base_score", match="cpe23_uri"
)


def _repair_outcomes_sql(table: str, item_key: str) -> str:
    validated_sql = validate_rows_sql(
        table, f"damaged_{table.removeprefix('cve_')}", typed=True
    )
    cve_id_column = "id" if table == "cves" else "cve_id"
    return f"""SELECT '{table}' AS table_name, row_no, {cve_id_column} AS cve_id,
        coalesce(refusal, if(
            row_no = min(row_no) OVER (PARTITION BY refusal, id), 'kept', 'renumbered')) AS outcome,
        if(refusal IS NULL, coalesce(_modified_at, '2025-06-01'), NULL) AS _modified_at
    FROM (
        SELECT *, CASE WHEN broken <> [] THEN 'invalid'
            WHEN {cve_id_column} NOT IN (FROM parents) THEN 'orphan'
            WHEN row_number() OVER (PARTITION BY broken = [], {cve_id_column}, {item_key}
                ORDER BY _modified_at DESC NULLS LAST, row_no DESC) > 1 THEN 'superseded'
            END AS refusal
        FROM ({validated_sql}))"""


REPAIR_STORE = f"""
    WITH parents AS (
        SELECT id FROM ({validate_rows_sql("cves", "damaged_cves", typed=True)}) WHERE broken = [])
    {" UNION ALL ".join(_repair_outcomes_sql(*table_and_key) for table_and_key in ITEM_KEYS.items())}"""
