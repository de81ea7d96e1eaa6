"""DuckDB reference queries for the corpus job outputs that can be expressed in SQL.

These queries are written for clarity, not for scale, and share no code with the jobs. The
tests compare each job with its reference query on the columns that the query returns.
"""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_TOKENS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _build_ngrams_sql(table: str, key: str, tokens_expr: str, width: int) -> str:
    """Build SQL for the n-gram (``run``) of up to ``width`` words at each position (``place``)."""
    return f"""
    SELECT {key}, place, n_words, string_agg(word, ' ') OVER (
        PARTITION BY {key}, row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING
    ) AS run
    FROM (
        SELECT {key}, row_no, len(words) AS n_words, unnest(words) AS word,
            unnest(range(len(words))) AS place
        FROM (SELECT {key}, row_number() OVER () AS row_no, {tokens_expr} AS words FROM {table})
    )"""


NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, run FROM ({_build_ngrams_sql("documents", "doc_id", _WHITESPACE_TOKENS, 5)})
    WHERE place = 0 OR place + 5 <= n_words
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other ON one.run = other.run AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(origin) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached GROUP BY doc_id
"""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, unnest(lines) AS line, unnest(range(len(lines))) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS lines FROM documents)
),
marked AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS goes
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) content FROM lines)
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (goes) AS n_removed,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') END AS text
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

COMMON_LICENSE_NAMES = f"""
WITH names (label, name) AS (
    VALUES ('mit', 'mit license'), ('apache', 'apache license'), ('gpl', 'general public license')
),
places AS (
    SELECT doc_id, place, label FROM ({_build_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_TOKENS, 3)})
    JOIN names ON starts_with(run || ' ', name || ' ')
)
SELECT doc_id, len({_ALPHANUMERIC_TOKENS}) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN places USING (doc_id) GROUP BY doc_id, text
"""

BENCHMARK_OVERLAP = f"""
WITH windows AS (
    SELECT DISTINCT item_id::VARCHAR AS item, run, least(n_words, 10) AS width
    FROM ({_build_ngrams_sql("benchmark", "item_id", _ALPHANUMERIC_TOKENS, 10)})
    WHERE place = 0 OR place + 10 <= n_words
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word
    FROM ({_build_ngrams_sql("documents", "doc_id", _ALPHANUMERIC_TOKENS, 10)}) AS runs JOIN windows
    ON split_part(runs.run, ' ', 1) = split_part(windows.run, ' ', 1)
        AND starts_with(runs.run || ' ', windows.run || ' ')
)
SELECT doc_id, len({_ALPHANUMERIC_TOKENS}) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM documents LEFT JOIN hits USING (doc_id) GROUP BY doc_id, text
"""
