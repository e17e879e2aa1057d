"""Brute-force reference implementations of the ``queries`` that can be expressed in DuckDB SQL."""

EXACT_COPY_GROUPS = r"""
WITH tidy AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM tidy
WINDOW same AS (PARTITION BY text)
"""

NEAR_COPY_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[n:n + 4], ' ')
        FOR n IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM worded
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS other_id FROM sets
    UNION
    SELECT reachable.doc_id, links.other_id
    FROM reachable JOIN links ON reachable.other_id = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other_id) FROM reachable WHERE doc_id = sets.doc_id) AS component_id
FROM sets
"""
