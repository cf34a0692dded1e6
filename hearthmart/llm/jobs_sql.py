"""Brute-force DuckDB reference queries that the tests use to verify some jobs' output."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE said AS (
    SELECT doc_id, {_WORDS.format(text=_LOWERED)} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([words[i:i + 3] FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM said WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS found FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON found = one
)
SELECT doc_id, n AS n_shingles, min(found) AS component_id, doc_id = min(found) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

WORD_STATISTICS_SQL = rf"""
WITH said AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS.format(text="text")} AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[first:first + 2] FOR first IN range(1, len(words) - 1)]) AS run
    FROM said
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM said LEFT JOIN repeated USING (doc_id)
"""
