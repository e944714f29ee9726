"""Brute-force DuckDB reference queries for the jobs that have exact expected results."""

from chartlake.llm.jobs import URL_RULES

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TEXT = "coalesce(text, '')"
_LOWER_WORDS = _WORDS.format(_LOWER.format(_TEXT))
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWER.format(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_URL_PART = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"

URL_VERDICTS = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id, {_LOWER.format(_URL_PART.format(1))} AS host, {_URL_PART.format(2)} AS path
    FROM pages
)
SELECT page_id, host, path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) AS best ON true
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (SELECT doc_id, {_LOWER_WORDS} AS w FROM documents),
sets AS MATERIALIZED (
    SELECT doc_id, list_distinct(
        [array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2)) IF len(w) > 0]
    ) AS shingles
    FROM words
),
shingles AS MATERIALIZED (SELECT DISTINCT doc_id, unnest(shingles) AS shingle FROM sets),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets
LEFT JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

CONTAMINATION_REPORT = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS w FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, least(len(w), 10) AS width, unnest(
        [array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]
    ) AS phrase
    FROM items WHERE len(w) > 0
),
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_ALPHANUMERIC_WORDS} AS w FROM documents
),
phrases AS (
    SELECT row, width, unnest(range(1, len(w) - width + 2)) AS first, unnest(
        [array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]
    ) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT row, item_id::VARCHAR AS item, unnest(range(first, first + width)) AS word
    FROM phrases JOIN windows USING (width, phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT row, doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (row)
GROUP BY row, doc_id, n_words
"""

QUALITY_COUNTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, {_TEXT} AS body, {_WORDS.format(_TEXT)} AS w,
        [l FOR l IN string_split({_TEXT}, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
),
windows AS (
    SELECT row, unnest(range(1, len(w) - 1)) AS first,
        unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, len(w) - 1)]) AS phrase
    FROM texts
),
repeated AS (SELECT row, first FROM windows QUALIFY count(*) OVER (PARTITION BY row, phrase) > 1),
covered AS (
    SELECT row, count(DISTINCT first + step) AS n
    FROM repeated, range(3) AS steps(step) GROUP BY row
)
SELECT doc_id, len(w) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row)
"""
