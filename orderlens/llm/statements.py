"""DuckDB reference implementations of three of the queries, written for clarity rather than scale."""

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW copies AS (PARTITION BY content)
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        list_transform(range(1, greatest(len(words) - 2, least(len(words), 1)) + 1),
            lambda i: array_to_string(words[i:i + 2], ' '))
    ) AS shingles
    FROM worded
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
), terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), counted AS (
    SELECT doc_id, term, count(*) AS tf FROM terms WHERE doc_id IS NOT NULL GROUP BY ALL
), weighted AS (
    SELECT doc_id, term, tf,
        floor(1000 * ln((2 * count(DISTINCT doc_id) OVER () + 2) / (2 * count(*) OVER (PARTITION BY term) + 1))) AS w,
        10 + 90 * sum(tf) OVER (PARTITION BY doc_id) * count(DISTINCT doc_id) OVER () // sum(tf) OVER () AS m
    FROM counted
), scored AS (
    SELECT item_id, doc_id, sum(w::BIGINT * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM weighted JOIN (SELECT DISTINCT item_id, term FROM terms WHERE item_id IS NOT NULL) USING (term)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored
WHERE score > 0
QUALIFY rank <= 10
"""
