"""DuckDB SQL equivalents of the topic queries, computing final results in one batch of all messages."""

from shelfwright.queries.common_sql import (
    DEPARTMENT,
    LISTINGS,
    MESSAGES,
    cleaning_ctes,
    tfidf_ctes,
    scored,
    upsert_sql,
)

PRICE_STREAM_SQL = f"""
WITH RECURSIVE {LISTINGS}, {scored("listings")}
SELECT * EXCLUDE (prediction), prediction::FLOAT AS optimized_price FROM scored"""

SCORE_MESSAGE_STREAM_SQL = f"""
WITH RECURSIVE {MESSAGES}, {scored("valid")}
{upsert_sql("SELECT *, prediction::FLOAT AS optimized_price FROM scored")}"""

PRICE_STREAM_RESTART_SQL = f"""
WITH RECURSIVE {MESSAGES}, {scored("valid")}
SELECT review_id_indexed, count(*) AS n_applied, max(msg_offset) AS last_offset,
       arg_max(discounted_price, msg_offset) AS discounted_price,
       arg_max(prediction, msg_offset)::FLOAT AS optimized_price
FROM scored GROUP BY review_id_indexed"""

DECODE_MESSAGES_SQL = f"WITH {MESSAGES} SELECT * FROM valid"

TOPIC_COMPACTION_SQL = """
SELECT msg_offset, octet_length(msg_value) AS n_bytes,
       CASE WHEN msg_key IS NULL THEN 0 ELSE count(*) OVER same_key - 1 END AS n_superseded
FROM listing_messages WINDOW same_key AS (PARTITION BY msg_key)
QUALIFY msg_key IS NULL OR (msg_offset = max(msg_offset) OVER same_key AND msg_value IS NOT NULL)"""

SUBSCRIBE_FROM_LATEST_SQL = """
SELECT msg_offset, sent_at, octet_length(msg_value) AS n_bytes FROM listing_messages
QUALIFY row_number() OVER (ORDER BY msg_offset) > count(*) OVER () // 2 AND n_bytes > 0"""

STREAM_MESSAGE_REJECTS_SQL = f"""
WITH {MESSAGES}
SELECT msg_offset, reason, octet_length(msg_value) AS n_bytes
FROM decoded WHERE reason IS NOT NULL"""

STREAM_DROP_RETRIES_SQL = """
SELECT min(msg_offset) AS msg_offset, sent_at, octet_length(msg_value) AS n_bytes
FROM listing_messages GROUP BY sent_at, msg_key, msg_value"""

STREAM_TOPIC_HEALTH_SQL = """
WITH timed AS (
    SELECT *, epoch_us(max(sent_at) OVER (ORDER BY msg_offset)) - epoch_us(sent_at) AS delay
    FROM listing_messages
)
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (coalesce(octet_length(msg_value), 0) = 0) AS n_empty,
       count(*) FILTER (msg_key IS NULL) AS n_keyless,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS n_bytes,
       count(*) FILTER (delay > 600000000) AS n_late
FROM timed GROUP BY ALL"""

STREAM_PRICE_CHANGES_SQL = f"""
WITH {MESSAGES}
SELECT msg_offset, product_id_indexed, lag(msg_offset) OVER product AS previous_offset,
       lag(discounted_price) OVER product AS old_price, discounted_price AS new_price
FROM valid WHERE product_id_indexed IS NOT NULL AND discounted_price IS NOT NULL
WINDOW product AS (PARTITION BY product_id_indexed ORDER BY msg_offset)
QUALIFY old_price != new_price"""

STREAM_DEPARTMENT_PRICES_SQL = f"""
WITH RECURSIVE {MESSAGES},
newest AS (
    SELECT * FROM valid QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY review_id_indexed)
),
{scored("newest")}
SELECT {DEPARTMENT} AS department, count(*) AS n_reviews,
       avg(discounted_price) AS avg_discounted_price, avg(prediction) AS avg_optimized_price
FROM scored GROUP BY ALL"""

_STORED_AND_MESSAGE_TEXTS = """
    SELECT {'is_stored': true, 'no': review_id_indexed} AS id, about_product FROM stored_listings
    UNION ALL SELECT {'is_stored': false, 'no': msg_offset}, about_product FROM valid"""

STREAM_ANCHOR_SIMILARITY_SQL = f"""
WITH {MESSAGES}, {tfidf_ctes(_STORED_AND_MESSAGE_TEXTS, fitted_on="id.is_stored")},
anchor AS (SELECT min(review_id_indexed) FROM stored_listings WHERE product_id_indexed = 1),
dots AS (
    SELECT m.id.no AS msg_offset, sum(m.unit_weight * a.unit_weight) AS dot
    FROM entries m JOIN entries a USING (bucket)
    WHERE NOT m.id.is_stored AND a.id.is_stored AND a.id.no = (FROM anchor) GROUP BY ALL
)
SELECT msg_offset, review_id_indexed, coalesce(dot, 0) AS similarity
FROM valid LEFT JOIN dots USING (msg_offset) WHERE (FROM anchor) IS NOT NULL"""

STREAM_INGEST_LISTINGS_SQL = f"""
WITH {cleaning_ctes()}
SELECT product_id, user_id, review_id, product_name, discounted_price, actual_price,
       discount_percentage, rating, rating_count, about_product, user_name, review_title,
       review_content, category_list
FROM survivors"""
