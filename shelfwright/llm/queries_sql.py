"""Brute-force DuckDB reference implementations of the corpus queries that SQL can express."""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 13) AS size FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, size, unnest(range(1, len(words) - size + 2)) AS start,
        unnest([array_to_string(words[n : n + size - 1], ' ')
                FOR n IN range(1, len(words) - size + 2)]) AS passage
    FROM texts JOIN sizes ON NOT is_item OR size = least(len(words), 13)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
        unnest(range(doc.start, doc.start + doc.size)) AS place
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT id, count(DISTINCT place) AS n_places, count(DISTINCT item_id) AS n_ids,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_places, 0) AS n_hit,
    coalesce(n_ids, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 49)) AS start,
        unnest([md5(array_to_string(words[n + 1 : n + 50], ' ')) FOR n IN range(len(words) - 49)])
            AS passage
    FROM texts
), repeated AS (
    SELECT doc_id, start, doc_id = min(doc_id) OVER (PARTITION BY passage) AS is_first
    FROM windows QUALIFY count(DISTINCT doc_id) OVER (PARTITION BY passage) > 1
), gaps AS (
    SELECT *, coalesce(start - lag(start) OVER (PARTITION BY doc_id, is_first ORDER BY start), 51)
        AS gap
    FROM repeated
), spans AS (
    SELECT *, count_if(gap > 50) OVER (PARTITION BY doc_id, is_first ORDER BY start) AS span
    FROM gaps
)
SELECT doc_id, min(start)::INT AS start_word, max(start)::INT + 50 AS end_word,
    end_word - start_word AS n_words, is_first
FROM spans GROUP BY doc_id, is_first, span
"""
