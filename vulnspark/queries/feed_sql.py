"""Reference SQL for the queries in ``feed``."""

from __future__ import annotations

from vulnspark.queries.shared_sql import (
    FEED_CTES,
    HEADER_COLUMNS,
    RECORD_ORDER_DESC,
    RATING_COLUMNS,
    RECORD_KEY_COLUMNS,
    build_loaded_ctes,
)

FEED_SCAN = f"""WITH {FEED_CTES}
    SELECT run_id, start_index, results_per_page, total_results, len(elements) AS n_records,
        elements[1]->>'$.cve.id' AS first_cve_id, elements[-1]->>'$.cve.id' AS last_cve_id
    FROM good_pages"""

FEED_PAGE_COVERAGE = f"""WITH {FEED_CTES},
    first_responses AS (
        FROM good_pages QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY start_index) = 1),
    origins AS (SELECT run_id, min(start_index) AS origin FROM pages GROUP BY run_id),
    due AS (
        SELECT run_id, unnest(range(origin, total_results, results_per_page)) AS start_index,
            true AS is_due
        FROM first_responses JOIN origins USING (run_id)
        WHERE results_per_page > 0 AND total_results > 0)
    SELECT run_id, start_index, is_due IS NOT NULL AS expected,
        CASE WHEN status_code IS NULL THEN 'missing' WHEN reason IS NULL THEN 'present'
            ELSE 'bad' END AS state,
        count(is_due) OVER (PARTITION BY run_id) AS n_expected
    FROM due FULL JOIN pages USING (run_id, start_index)"""

FEED_BAD_PAGES = f"""WITH {FEED_CTES}
    SELECT run_id, start_index, fetched_at, status_code, reason
    FROM pages WHERE reason IS NOT NULL"""

FEED_VIOLATIONS = f"""WITH {FEED_CTES}
    SELECT {RECORD_KEY_COLUMNS}, table_name, column_name, rule, cve_id, count(*) AS n_rows
    FROM findings GROUP BY ALL"""

FEED_UNRECOVERED_CVES = f"""WITH {FEED_CTES},
    last_sent AS (
        FROM records WHERE cve_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY {RECORD_ORDER_DESC}) = 1),
    known AS (SELECT id FROM cves UNION SELECT id FROM valid_records)
    SELECT cve_id, {RECORD_KEY_COLUMNS}, if(cve_id IN (FROM known), 'outdated', 'missing') AS state
    FROM last_sent ANTI JOIN valid_records USING ({RECORD_KEY_COLUMNS})"""

FEED_UNREAD_FIELDS = f"""WITH {FEED_CTES},
    objects AS (
        SELECT fetched_at, 'cve.' AS prefix, cve AS object,
            ['id', 'published', 'lastModified', 'sourceIdentifier', 'vulnStatus', 'descriptions',
                'metrics', 'configurations', 'references'] AS known
        FROM records
        UNION ALL SELECT fetched_at, 'cve.metrics.', cve->'metrics',
            ['cvssMetricV2', 'cvssMetricV30', 'cvssMetricV31']
        FROM records),
    fields AS (SELECT *, unnest(json_keys(object)) AS name FROM objects)
    SELECT prefix || name AS field_path, count(*) AS n_records,
        count(*) FILTER (json_type(object, '$."' || name || '"') <> 'NULL') AS n_filled,
        min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
    FROM fields WHERE NOT list_contains(known, name) GROUP BY ALL"""

NORMALIZE_CVES = (
    f"WITH {FEED_CTES} SELECT {RECORD_KEY_COLUMNS}, {HEADER_COLUMNS} FROM sent_cves"
)

NORMALIZE_DESCRIPTIONS = f"""WITH {FEED_CTES}
    SELECT {RECORD_KEY_COLUMNS}, item_pos, cve_id, lang, value FROM sent_cve_description"""

NORMALIZE_METRICS = f"WITH {FEED_CTES} SELECT {RECORD_KEY_COLUMNS}, item_pos, {RATING_COLUMNS} FROM sent_cve_impact"

NORMALIZE_CPE = f"""WITH {FEED_CTES}
    SELECT {RECORD_KEY_COLUMNS}, config_pos, node_pos, match_pos, cve_id, match_criteria_id, cpe23_uri,
        flag_vulnerable
    FROM sent_cve_cpe"""

NORMALIZE_REFERENCES = f"""WITH {FEED_CTES}
    SELECT {RECORD_KEY_COLUMNS}, item_pos, cve_id, url, source FROM sent_cve_references"""

CONFLICTING_METRICS = f"""WITH {FEED_CTES}
    SELECT cve_id, version, count(*) AS n_ratings, min(base_score) AS min_score,
        max(base_score) AS max_score, arg_max(base_score, item_pos) AS kept_score,
        count(DISTINCT base_severity) > 1 AS severity_differs
    FROM sent_cve_impact SEMI JOIN last_records USING ({RECORD_KEY_COLUMNS})
    GROUP BY ALL HAVING count(DISTINCT base_score) > 1"""


def _preview_sql(table: str, columns: str) -> str:
    col_names = [name.strip() for name in columns.split(",")]
    key_cols = col_names[: 1 if table == "cves" else 2]
    item_key = "''" if table == "cves" else f"sent.{key_cols[1]}::VARCHAR"
    diff_exprs = ", ".join(
        f"CASE WHEN sent.{name} IS DISTINCT FROM held.{name} THEN '{name}' END"
        for name in sorted(col_names[len(key_cols) :])
    )
    return f"""
    SELECT '{table}' AS table_name, sent.cve_id, {item_key} AS item_key,
        CASE WHEN _created_at IS NULL THEN 'insert' WHEN concat({diff_exprs}) = '' THEN 'same'
            ELSE 'update' END AS effect,
        if(_created_at IS NULL, '', concat_ws(',', {diff_exprs})) AS changed_columns
    FROM loaded_{table} AS sent LEFT JOIN {table} AS held USING ({", ".join(key_cols)})"""


RELOAD_PREVIEW = f"""WITH {FEED_CTES}, {build_loaded_ctes()}
    {_preview_sql("cves", HEADER_COLUMNS)}
    UNION ALL {_preview_sql("cve_impact", RATING_COLUMNS)}
    UNION ALL {_preview_sql("cve_description", "cve_id, lang, value")}
    UNION ALL {_preview_sql("cve_cpe", "cve_id, match_criteria_id, flag_vulnerable, cpe23_uri")}
    UNION ALL {_preview_sql("cve_references", "cve_id, url, source")}"""

STALE_OVERWRITES = f"""WITH {FEED_CTES}
    SELECT {RECORD_KEY_COLUMNS}, cve_id, sent.last_modified_at,
        greatest(held.last_modified_at, max(sent.last_modified_at) OVER (
            feed_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS newest_before,
        lead(cve_id) OVER feed_order IS NULL AS is_final
    FROM valid_records AS sent LEFT JOIN cves AS held USING (id)
    WINDOW feed_order AS (PARTITION BY cve_id ORDER BY {RECORD_KEY_COLUMNS})
    QUALIFY sent.last_modified_at < newest_before"""

STATUS_HISTORY = f"""WITH {FEED_CTES},
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY cve_id ORDER BY {RECORD_KEY_COLUMNS}) AS n,
            n - row_number() OVER (PARTITION BY cve_id, vuln_status ORDER BY {RECORD_KEY_COLUMNS}) AS island
        FROM valid_records),
    spells AS (
        SELECT cve_id, vuln_status, min(n) AS first_n, arg_min(fetched_at, n) AS valid_from,
            count(*) AS n_records
        FROM islands GROUP BY cve_id, vuln_status, island)
    SELECT cve_id, (row_number() OVER in_order)::INT AS spell, vuln_status, valid_from,
        lead(valid_from) OVER in_order AS valid_to, n_records
    FROM spells WINDOW in_order AS (PARTITION BY cve_id ORDER BY first_n)"""

SEVERITY_AS_OF = f"""WITH {FEED_CTES},
    months AS (SELECT DISTINCT date_trunc('month', fetched_at)::DATE AS month_start FROM pages),
    known AS (
        SELECT month_start, cve_id, version, base_severity
        FROM sent_cve_impact SEMI JOIN valid_records USING ({RECORD_KEY_COLUMNS})
            JOIN months ON fetched_at < month_start + INTERVAL 1 MONTH
        QUALIFY row_number() OVER (PARTITION BY month_start, cve_id, version
            ORDER BY {RECORD_ORDER_DESC}, item_pos DESC) = 1),
    verdicts AS (
        SELECT month_start, cve_id, arg_max(base_severity, version) AS severity
        FROM known GROUP BY ALL)
    SELECT month_start, severity, count(*) AS n_cves
    FROM verdicts WHERE severity IS NOT NULL GROUP BY ALL"""

_LATEST_SCORE_CTES = f"""{FEED_CTES},
    scores AS (
        SELECT cve_id, base_score AS score
        FROM sent_cve_impact SEMI JOIN last_records USING ({RECORD_KEY_COLUMNS})
        QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY version DESC, item_pos DESC) = 1),
    last_scored AS (
        SELECT cve_id, cve, published_at, score
        FROM records JOIN last_records USING ({RECORD_KEY_COLUMNS}, cve_id) LEFT JOIN scores USING (cve_id))"""


def _parse_version_sql(version_expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({version_expr}, '\d+(\.\d+)*') THEN try_cast(
        string_split(regexp_replace({version_expr}, '(\.0+)+$', ''), '.') AS HUGEINT[]) END"""


_WITHIN_BOUNDS = " AND ".join(
    f"((item->>'version{bound}') IS NULL OR numbers {op} {_parse_version_sql(f"item->>'version{bound}'")})"
    for bound, op in {
        "StartIncluding": ">=",
        "StartExcluding": ">",
        "EndIncluding": "<=",
        "EndExcluding": "<",
    }.items()
)
_CPE_PARTS = """split_part(name, ':', 4) AS vendor, split_part(name, ':', 5) AS product,
    split_part(name, ':', 6) AS version"""

RELEASE_EXPOSURE = f"""WITH {_LATEST_SCORE_CTES},
    releases AS (
        SELECT *, {_parse_version_sql("version")} AS numbers
        FROM (SELECT DISTINCT {_CPE_PARTS} FROM (SELECT cpe23_uri AS name FROM cve_cpe))
        WHERE numbers IS NOT NULL),
    items AS (
        SELECT cve_id, score, unnest(cve->'$.configurations[*].nodes[*].cpeMatch[*]') AS item
        FROM last_scored),
    affected AS MATERIALIZED (
        SELECT *, item->>'criteria' AS name, {_CPE_PARTS}
        FROM items WHERE (item->>'vulnerable')::BOOLEAN),
    covering AS (
        SELECT vendor, product, releases.version, cve_id, score
        FROM releases JOIN affected USING (vendor, product)
        WHERE if(affected.version = '*', {_WITHIN_BOUNDS},
            numbers = {_parse_version_sql("affected.version")}))
    SELECT vendor, product, version, count(DISTINCT cve_id) AS n_cves, max(score) AS max_score
    FROM releases LEFT JOIN covering USING (vendor, product, version) GROUP BY ALL"""

RANK_WEAKNESSES = f"""WITH {_LATEST_SCORE_CTES},
    coded AS (
        SELECT DISTINCT * FROM (
            SELECT cve_id, year(published_at)::INT AS year, score,
                unnest(cve->>'$.weaknesses[*].description[*].value') AS code
            FROM last_scored)
        WHERE code IS NOT NULL),
    years AS (SELECT year, count(DISTINCT cve_id) AS n_coded FROM coded GROUP BY year)
    SELECT year, code, count(*) AS n_cves, count(*) / n_coded AS share,
        coalesce(sum(score), 0)::DECIMAL(20,1) AS total_score, avg(score) AS mean_score,
        (row_number() OVER (PARTITION BY year ORDER BY total_score DESC, code))::INT AS place
    FROM coded JOIN years USING (year) GROUP BY year, code, n_coded"""
