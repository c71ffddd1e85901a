"""DuckDB equivalents of the corpus jobs that can be expressed in plain SQL, over the ``documents`` table."""

from string import ascii_lowercase, ascii_uppercase


def _lower_case(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


DEDUPLICATED_LINES_SQL = rf"""
    WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
    lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM texts),
    keyed AS (
        SELECT *, regexp_replace({_lower_case('line')}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
        FROM lines),
    shared AS (
        SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
        GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
    judged AS (SELECT *, coalesce(keeper <> doc_id, false) AS dropped FROM keyed LEFT JOIN shared USING (key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all({_lower_case('text')}, '[^\x20\x09-\x0D]+') AS parts FROM documents),
    words AS (
        SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS place, len(parts) AS n_words
        FROM texts),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
        FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n_words - 2, 1)),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    pairs AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)),
    reached(doc_id, one) AS (
        SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, other FROM reached JOIN links USING (one))
    SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
    FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
