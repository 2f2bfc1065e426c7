"""DuckDB reference SQL for the corpus queries with exact results, computed on words rather than hashes."""

import string

_LOWERED = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD = r"[^\x20\x09-\x0D]+"

NGRAM_JACCARD_COMPONENTS = f"""
WITH RECURSIVE words AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '{_WORD}') AS w FROM documents),
placed AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT pairs.doc_id, other FROM pairs JOIN sizes a ON a.doc_id = pairs.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS root FROM sizes
    UNION SELECT other, root FROM reached JOIN links USING (doc_id) WHERE root < other)
SELECT doc_id, n_shingles,
    (SELECT min(root) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes"""

BASIC_TEXT_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '{_WORD}') AS w,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '{_WORD}')] AS lines
    FROM documents),
placed AS (SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER next_eight AS run FROM placed
    WINDOW next_eight AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY place <= n - 7),
repeated AS (SELECT doc_id, place FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 8)) FROM repeated),
repeats AS (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY ALL)
SELECT doc_id, len(w) AS n_words, coalesce(list_sum([length(word) FOR word IN w]), 0)::BIGINT AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)"""
