"""Plain DuckDB SQL for the queries whose whole result SQL can state. The tests compare the queries with it."""

SUBSTRING_DEDUP_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM worded
), windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER fifty) AS content
    FROM places
    WINDOW fifty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 49 <= n_words
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY content)
), removed AS (
    SELECT doc_id, place + unnest(range(50)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM places ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

LINE_DEDUP_SQL = r"""
WITH pages AS (
    SELECT doc_id, source, text, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), places AS (
    SELECT doc_id, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, line) AS line_pages FROM places
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS kept_text
    FROM counted
    WHERE NOT (regexp_matches(line, '[^\x20\x09-\x0D]') AND line_pages >= 3 AND 100 * line_pages > site_pages)
    GROUP BY doc_id
)
SELECT
    doc_id,
    source,
    coalesce(len(lines), 0) AS n_lines,
    coalesce(len(lines), 0) - coalesce(n_kept, 0) AS n_dropped,
    CASE WHEN text IS NOT NULL THEN coalesce(kept_text, '') END AS text
FROM pages LEFT JOIN kept USING (doc_id)
"""
