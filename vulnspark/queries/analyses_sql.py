"""Brute-force reference SQL for the exact (non-approximate) queries in ``analyses``."""

from __future__ import annotations

from vulnspark.queries.shared_sql import SEVERITY_ORDER, build_view_ctes

_WITH_VIEWS = f"WITH RECURSIVE {build_view_ctes()}"

LATEST_SCORES = f"""{_WITH_VIEWS}
    SELECT id AS cve_id, published_at, vuln_status, coalesce(n_versions, 0) AS n_versions, version,
        base_score, impact_score, exploitability_score, severity, attack_vector, description
    FROM cves LEFT JOIN rated ON rated.cve_id = id LEFT JOIN english ON english.cve_id = id"""

SEVERITY_TREND_MONTHLY = f"""{_WITH_VIEWS},
    facts AS (
        SELECT date_trunc('month', published_at) AS published_in,
            coalesce(severity, 'UNRATED') AS severity
        FROM covered LEFT JOIN rated USING (cve_id)),
    grid AS (
        SELECT month_start::DATE AS month_start, unnest({SEVERITY_ORDER} || ['UNRATED']) AS severity
        FROM (SELECT unnest(generate_series(min(published_in), max(published_in), INTERVAL 1 MONTH))
            AS month_start FROM facts))
    SELECT month_start, severity,
        count(*) FILTER (published_in = month_start) AS n_cves,
        count(*) FILTER (datediff('month', published_in, month_start) BETWEEN 0 AND 11)
            AS n_last_12,
        count(*) FILTER (published_in <= month_start) AS n_to_date
    FROM grid LEFT JOIN facts USING (severity) GROUP BY ALL"""

SEVERITY_BY_ATTACK_VECTOR = f"""{_WITH_VIEWS},
    facts AS (
        SELECT coalesce(severity, 'UNKNOWN') AS s, coalesce(attack_vector, 'UNKNOWN') AS v
        FROM covered LEFT JOIN rated USING (cve_id))
    SELECT coalesce(s, 'ALL') AS severity, coalesce(v, 'ALL') AS attack_vector, count(*) AS n_cves,
        count(*) / (SELECT count(*) FROM facts) AS share
    FROM facts GROUP BY CUBE (s, v) HAVING count(*) > 0"""

SEVERITY_SHIFT_BETWEEN_VERSIONS = """
    SELECT *,
        n_cves / sum(n_cves) OVER (PARTITION BY from_version, to_version, from_severity) AS share
    FROM (
        SELECT a.version AS from_version, b.version AS to_version,
            coalesce(a.base_severity, 'UNKNOWN') AS from_severity,
            coalesce(b.base_severity, 'UNKNOWN') AS to_severity, count(*) AS n_cves,
            avg(a.base_score) AS mean_from_score, avg(b.base_score) AS mean_to_score
        FROM cve_impact AS a ASOF JOIN cve_impact AS b
            ON a.cve_id = b.cve_id AND a.version < b.version
        GROUP BY ALL)"""

_CPE_FIELDS = """kind vendor product version update_name edition lang sw_edition target_sw
    target_hw other"""
_CPE_PATTERN = r"(?s)^cpe:2\.3" + r":((?:[^\\:]|\\.)*)" * 11 + "$"
_UNESCAPED_FIELDS = ", ".join(
    rf"CASE WHEN well_formed THEN regexp_replace(parts.{name}, '\\(.)', '\1', 'gs') END AS {name}"
    for name in _CPE_FIELDS.split()
)

PARSE_CPE_NAMES = f"""
    SELECT cpe23_uri, n_rows, well_formed, {_UNESCAPED_FIELDS},
        split_part(cpe23_uri, ':', 5) AS plain_product,
        well_formed AND product <> plain_product AS differs
    FROM (
        SELECT cpe23_uri, count(*) AS n_rows,
            regexp_matches(cpe23_uri, '{_CPE_PATTERN}') AS well_formed,
            regexp_extract(cpe23_uri, '{_CPE_PATTERN}', {_CPE_FIELDS.split()}) AS parts
        FROM cve_cpe GROUP BY cpe23_uri)"""

PRODUCT_RISK_PROFILE = f"""{_WITH_VIEWS}
    SELECT vendor, product, sum(n)::BIGINT AS n_rows, count(*) AS n_cves,
        count(*) FILTER (severity = 'CRITICAL') AS n_critical,
        avg(base_score) AS mean_score, max(base_score) AS max_score,
        min(published_at) AS first_published_at, max(published_at) AS last_published_at
    FROM (SELECT cve_id, vendor, product, count(*) AS n FROM matches WHERE flag_vulnerable
            GROUP BY ALL)
        JOIN covered USING (cve_id) LEFT JOIN rated USING (cve_id)
    GROUP BY ALL"""

WORST_PRODUCTS_PER_YEAR = f"""{_WITH_VIEWS},
    ranked AS (
        SELECT *, (row_number() OVER (
            PARTITION BY published_year ORDER BY n_cves DESC, product))::INT AS place
        FROM (
            SELECT year(published_at)::INT AS published_year, product,
                count(DISTINCT cve_id) AS n_cves
            FROM matches JOIN covered USING (cve_id) WHERE flag_vulnerable GROUP BY ALL))
    SELECT a.published_year, a.place, a.product, a.n_cves,
        coalesce(b.n_cves, 0) AS previous_n_cves, b.place AS previous_place
    FROM ranked AS a LEFT JOIN ranked AS b
        ON a.product = b.product AND a.published_year = b.published_year + 1
    WHERE a.place <= 10"""

TOP_CVES_PER_PRODUCT = f"""{_WITH_VIEWS}
    SELECT vendor, product, (row_number() OVER (
        PARTITION BY vendor, product ORDER BY impact_score DESC, cve_id))::INT AS place,
        cve_id, impact_score
    FROM (SELECT DISTINCT cve_id, vendor, product FROM matches WHERE flag_vulnerable)
        JOIN covered USING (cve_id) JOIN rated USING (cve_id)
    WHERE impact_score IS NOT NULL QUALIFY place <= 10"""

PRODUCTS_AFFECTED_TOGETHER = f"""{_WITH_VIEWS},
    affected AS (
        SELECT *, count(*) OVER (PARTITION BY product) AS n
        FROM (SELECT DISTINCT cve_id, product FROM matches WHERE flag_vulnerable AND product <> ''))
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_both,
        a.n AS n_a, b.n AS n_b, count(*) / (a.n + b.n - count(*)) AS jaccard
    FROM affected AS a JOIN affected AS b ON a.cve_id = b.cve_id AND a.product < b.product
    GROUP BY a.product, b.product, a.n, b.n HAVING count(*) >= 2"""

_PAGERANK_CTES = ", ".join(
    f"""step_{step + 1} AS MATERIALIZED (
        SELECT product, 0.15 / n + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(score), 0) FROM step_{step} ANTI JOIN edges ON product = a) / n)
            AS score
        FROM nodes LEFT JOIN (
            SELECT b AS product, sum(score * share) AS received
            FROM edges JOIN step_{step} ON product = a GROUP BY b) USING (product))"""
    for step in range(20)
)

PLATFORM_CENTRALITY = f"""{_WITH_VIEWS},
    named AS (SELECT DISTINCT cve_id, product, flag_vulnerable FROM matches WHERE product <> ''),
    edges AS MATERIALIZED (
        SELECT v.product AS a, p.product AS b,
            count(*) / sum(count(*)) OVER (PARTITION BY v.product) AS share
        FROM named AS v JOIN named AS p USING (cve_id)
        WHERE v.flag_vulnerable AND NOT p.flag_vulnerable AND v.product <> p.product
        GROUP BY v.product, p.product),
    nodes AS MATERIALIZED (
        SELECT *, count(*) OVER () AS n
        FROM (SELECT a AS product FROM edges UNION SELECT b FROM edges)),
    step_0 AS (SELECT product, 1 / n AS score FROM nodes),
    {_PAGERANK_CTES}
    SELECT product, (SELECT count(*) FROM edges WHERE b = product) AS n_dependents, score
    FROM step_20"""

REFERENCE_HOSTS = r"""
    SELECT nullif(translate(
            regexp_replace(regexp_replace(regexp_extract(url, '^[A-Za-z]+://([^/?#]*)', 1),
                '(?s)^.*@', ''), ':\d*$', ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
        count(*) AS n_links, count(DISTINCT url) AS n_urls, count(DISTINCT cve_id) AS n_cves,
        count(DISTINCT source) AS n_sources
    FROM cve_references GROUP BY ALL"""

RELATED_CVE_CLUSTERS = """
    WITH RECURSIVE labels(cve_id, label) USING KEY (cve_id) AS (
        SELECT id, id FROM cves
        UNION ALL
        SELECT cve_id, min(offer)
        FROM (SELECT url, min(label) AS offer FROM labels JOIN cve_references USING (cve_id)
                GROUP BY url)
            JOIN cve_references USING (url) JOIN recurring.labels AS so_far USING (cve_id)
        WHERE offer < so_far.label GROUP BY cve_id)
    SELECT cve_id, label AS cluster_id, count(*) OVER (PARTITION BY label) AS cluster_size
    FROM labels"""

RESOLVE_DUPLICATE_CHAINS = rf"""{_WITH_VIEWS},
    rejected AS (
        SELECT id, [mention FOR mention IN regexp_extract_all(description, 'CVE-\d{{4}}-\d{{4,}}')
            IF mention <> id][1] AS target
        FROM cves LEFT JOIN english ON id = cve_id WHERE vuln_status = 'Rejected'),
    visited(origin, node) AS (
        SELECT id, id FROM rejected
        UNION SELECT origin, target FROM visited JOIN rejected ON id = node
            WHERE target IS NOT NULL),
    walks AS (
        SELECT origin, max(node) FILTER (target IS NULL) AS final_id, count(*) - 1 AS hops
        FROM visited LEFT JOIN rejected ON id = node GROUP BY origin)
    SELECT origin AS cve_id,
        CASE WHEN final_id IS NULL THEN 'loop' WHEN id IS NULL THEN 'unknown'
            WHEN vuln_status = 'Rejected' THEN 'dead_end' ELSE 'resolved' END AS outcome,
        final_id, CASE WHEN final_id IS NOT NULL THEN hops::INT END AS hops
    FROM walks LEFT JOIN cves ON id = final_id"""
