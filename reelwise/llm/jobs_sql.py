"""Brute-force DuckDB reference queries for the exact corpus jobs."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Compute connected components(id, lowest, n_links) from the symmetric edge list links(a, b).
_COMPONENTS_SQL = """
reach(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
),
components AS (
    SELECT a AS id, min(b) AS lowest, any_value(n_links) AS n_links
    FROM reach JOIN (SELECT a, count(*) AS n_links FROM links GROUP BY a) USING (a)
    GROUP BY a
)"""

JACCARD_COMPONENTS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_WORD_PATTERN}') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
    GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)
),{_COMPONENTS_SQL}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(lowest, doc_id) AS component_id,
    coalesce(n_links, 0) AS n_links, coalesce(lowest, doc_id) = doc_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n
    FROM split
),
passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM placed
),
starts AS (
    SELECT *, place + 35 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM passages
),
marked AS (
    SELECT doc_id, word, place,
        bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

BENCHMARK_HITS_SQL = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item,
        regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{_ALPHANUMERIC_WORD_PATTERN}') AS words
    FROM benchmark
),
wanted AS (
    SELECT item, least(len(words), 10) AS n, unnest(list_transform(
        range(greatest(len(words) - 9, 1)), lambda i: array_to_string(words[i + 1:i + 10], ' ')
    )) AS passage
    FROM items WHERE len(words) > 0
),
split AS (
    SELECT doc_id, regexp_extract_all(coalesce({_LOWERCASE_TEXT_SQL}, ''), '{_ALPHANUMERIC_WORD_PATTERN}') AS words
    FROM documents
),
passages AS (
    SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS place, unnest(list_transform(
        range(len(words) - n + 1), lambda i: array_to_string(words[i + 1:i + n], ' ')
    )) AS passage
    FROM split, (SELECT DISTINCT n FROM wanted)
),
hit AS (
    SELECT doc_id, item, unnest(range(place, place + n)) AS word
    FROM passages JOIN wanted USING (passage, n)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM split LEFT JOIN hit USING (doc_id)
GROUP BY doc_id
"""
