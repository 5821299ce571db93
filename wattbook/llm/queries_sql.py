"""DuckDB equivalents of the queries in `wattbook.llm.queries` that SQL can fully express."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(1, n - 4)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM texts
    UNION
    SELECT other, reached FROM reachable JOIN links USING (doc_id) WHERE reached < other
)
SELECT doc_id, n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n_shingles
"""

TEXTS_WITHOUT_REPEATED_WINDOWS = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
filled AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content <> ''
),
windows AS (
    SELECT doc_id, place AS opens, lead(place, 2) OVER down AS closes,
        [content, lead(content) OVER down, lead(content, 2) OVER down] AS contents
    FROM filled WINDOW down AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY closes IS NOT NULL
),
removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(opens, closes)) AS place, true AS gone
    FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, opens) > 1
),
marked AS (
    SELECT *, gone AND lag(gone) OVER (PARTITION BY doc_id ORDER BY place) IS NULL AS opens_span
    FROM lines LEFT JOIN removed USING (doc_id, place)
)
SELECT doc_id,
    CASE WHEN count(line) > 0
         THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (gone IS NULL), '')
    END AS text,
    count(*) FILTER (opens_span) AS n_removed_spans, count(gone) AS n_removed_lines
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
