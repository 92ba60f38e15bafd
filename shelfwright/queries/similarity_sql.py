"""DuckDB SQL equivalents of the exact similarity queries."""

from shelfwright.queries.common_sql import (
    DOCUMENT_TEXTS,
    PRODUCT_TEXTS,
    PRODUCTS,
    WORD_VECTORS,
    WORDS,
    expand_template,
    token_hash_ctes,
    tfidf_ctes,
)

ANCHOR_SIMILARITY_RANKING_SQL = f"""
WITH {tfidf_ctes(DOCUMENT_TEXTS)},
anchor AS (SELECT min(review_id_indexed) FROM stored_listings WHERE product_id_indexed = 1),
dots AS (
    SELECT d.id AS review_id_indexed, sum(d.unit_weight * a.unit_weight) AS dot
    FROM entries d JOIN entries a USING (bucket) WHERE a.id = (FROM anchor) GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY round(coalesce(dot, 0), 9) DESC, product_id_indexed, review_id_indexed
       ) AS position, product_id_indexed, review_id_indexed, coalesce(dot, 0) AS similarity
FROM stored_listings LEFT JOIN dots USING (review_id_indexed) WHERE (FROM anchor) IS NOT NULL"""

SIMILAR_PRODUCTS_SQL = f"""
SELECT * REPLACE (position::INTEGER AS position)
FROM ({ANCHOR_SIMILARITY_RANKING_SQL}) WHERE position <= 20"""

_TOP_K_PER_REQUEST = """
SELECT request_id, (row_number() OVER (
           PARTITION BY request_id ORDER BY round(similarity, 9) DESC, product_id_indexed
       ))::INTEGER AS position, * EXCLUDE (request_id)
FROM matches QUALIFY position <= 20"""


def _nearest_products_sql(requests_relation: str, n_buckets: int) -> str:
    return f"""
WITH {PRODUCTS}, {tfidf_ctes(PRODUCT_TEXTS, n_buckets)},
anchors AS (
    SELECT request_id, product_id_indexed AS id
    FROM {requests_relation} SEMI JOIN products USING (product_id_indexed)
),
dots AS (
    SELECT request_id, p.id AS product_id_indexed, sum(p.unit_weight * a.unit_weight) AS dot
    FROM anchors JOIN entries a USING (id) JOIN entries p USING (bucket) GROUP BY ALL
),
matches AS (
    SELECT request_id, product_id_indexed, coalesce(dot, 0) AS similarity
    FROM anchors JOIN products ON product_id_indexed != id
    LEFT JOIN dots USING (request_id, product_id_indexed)
) {_TOP_K_PER_REQUEST}"""


SIMILAR_PRODUCTS_BATCH_SQL = _nearest_products_sql("similarity_requests", 20)

SIMILAR_PRODUCTS_WIDE_SQL = f"""
SELECT * EXCLUDE (request_id)
FROM ({_nearest_products_sql("(SELECT 0 AS request_id, 1 AS product_id_indexed)", 262144)})"""

PHRASE_SEARCH_SQL = f"""
WITH {WORD_VECTORS},
phrase_weights AS (
    SELECT request_id, word, sum(idf) AS weight
    FROM (SELECT request_id, {expand_template(WORDS, ["phrase"])} AS word FROM similarity_requests)
    JOIN vocabulary USING (word) WHERE idf > 0 GROUP BY ALL
),
phrases AS (
    SELECT *, weight / sqrt(sum(weight * weight) OVER (PARTITION BY request_id)) AS wanted
    FROM phrase_weights
),
matches AS (
    SELECT request_id, id AS product_id_indexed, sum(unit * wanted) AS similarity
    FROM phrases JOIN units USING (word) GROUP BY ALL
) {_TOP_K_PER_REQUEST}"""

CHEAPER_ALTERNATIVES_SQL = f"""
WITH {WORD_VECTORS},
priced AS (SELECT units.*, discounted_price FROM units JOIN products ON id = product_id_indexed),
matches AS (
    SELECT request_id, p.id AS product_id_indexed, sum(p.unit * a.unit) AS similarity,
           p.discounted_price, a.discounted_price AS anchor_price
    FROM similarity_requests r JOIN priced a ON a.id = r.product_id_indexed
    JOIN priced p USING (word)
    WHERE 0 < p.discounted_price AND p.discounted_price < a.discounted_price GROUP BY ALL
) {_TOP_K_PER_REQUEST}"""

DESCRIPTION_VOCABULARY_SQL = f"""
WITH {token_hash_ctes(DOCUMENT_TEXTS)}
SELECT token, bucket, count(*) AS n_occurrences, count(DISTINCT id) AS n_documents,
       count(*) OVER (PARTITION BY bucket) AS n_bucket_tokens
FROM tokens JOIN buckets USING (token) GROUP BY token, bucket"""

IDF_WEIGHTS_SQL = f"""
WITH {tfidf_ctes(DOCUMENT_TEXTS)}
SELECT bucket, (SELECT count(*) FROM stored_listings) AS n_documents,
       count(id) AS document_frequency,
       ln(((SELECT count(*) FROM stored_listings) + 1) / (document_frequency + 1)) AS idf
FROM (SELECT range::INTEGER AS bucket FROM range(20)) LEFT JOIN counts USING (bucket)
GROUP BY bucket"""

DESCRIPTION_VECTORS_SQL = f"""
WITH {tfidf_ctes(DOCUMENT_TEXTS)}
SELECT id AS review_id_indexed, bucket, term_count, tfidf, unit_weight FROM entries"""
