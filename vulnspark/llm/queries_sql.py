"""DuckDB reference implementations of the text queries that can be expressed in SQL."""

# Compares every pair of lines that share a word, so this is only suitable for small tables.
LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, number, line,
           row_number() OVER (ORDER BY doc_id, number) AS place,
           list_distinct(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words
    FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    )
),
members AS (SELECT place, len(words) AS size, unnest(words) AS word FROM lines),
removed AS (
    SELECT DISTINCT later.place
    FROM members later
    JOIN members earlier ON later.word = earlier.word AND later.place > earlier.place
    WHERE 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.place, later.size, earlier.place, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN coalesce(
           string_agg(line, chr(10) ORDER BY number) FILTER (WHERE removed.place IS NULL), ''
       ) END AS text,
       count(line) AS n_lines,
       count(removed.place) AS n_removed_lines
FROM documents
LEFT JOIN lines USING (doc_id)
LEFT JOIN removed ON lines.place = removed.place
GROUP BY doc_id
"""
