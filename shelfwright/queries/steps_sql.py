"""DuckDB SQL equivalents of the individual step queries."""

from shelfwright.queries.common_sql import (
    LISTINGS,
    MESSAGES,
    TOKENS,
    cleaning_ctes,
    expand_template,
    encoded,
    id_counts,
    scored,
    upsert_sql,
)
from shelfwright.queries.similarity_sql import (
    ANCHOR_SIMILARITY_RANKING_SQL,
    DESCRIPTION_VECTORS_SQL,
)
from shelfwright.schemas import (
    DECIMAL_COLUMNS,
    DOCUMENT_COLUMNS,
    PRICE_FEATURES,
    RAW_ID_COLUMNS,
    REQUIRED_COLUMNS,
)

COLLECTION_SCAN_SQL = f"WITH {LISTINGS} SELECT * FROM listings"

COLLECTION_OVERWRITE_SQL = (
    f"SELECT {expand_template('@', DOCUMENT_COLUMNS)} FROM search_index"
)

PROJECT_COLUMNS_SQL = """
SELECT * EXCLUDE (img_link, product_link) RENAME (category AS category_path) FROM raw_listings"""

CONFORM_SCHEMA_SQL = (
    f"WITH {LISTINGS} SELECT *, NULL::FLOAT AS optimized_price FROM listings"
)

FILTER_EQUALS_SQL = (
    f"WITH {LISTINGS} SELECT * FROM listings WHERE product_id_indexed = 1"
)

DROP_INCOMPLETE_SQL = f"""
WITH {cleaning_ctes()} SELECT {expand_template("raw.@", REQUIRED_COLUMNS)} FROM flagged WHERE is_complete"""

_PARSED_FIELD_TEMPLATE = (
    "SELECT review_id, '@' AS field, raw.@ AS text, @ AS number FROM parsed"
)

PARSE_DECIMAL_TEXT_SQL = f"WITH {cleaning_ctes()} {expand_template(_PARSED_FIELD_TEMPLATE, DECIMAL_COLUMNS, ' UNION ALL ')}"

PARSE_COUNT_TEXT_SQL = f"""
WITH {cleaning_ctes()} SELECT review_id, raw.rating_count AS text, rating_count AS number FROM parsed"""

SPLIT_CATEGORY_SQL = (
    f"WITH {cleaning_ctes()} SELECT review_id, category, category_list FROM parsed"
)

DEDUP_BY_KEY_SQL = f"""
WITH {cleaning_ctes()}
SELECT {expand_template("@", (name for name in REQUIRED_COLUMNS if name != "category"))},
       n_copies, category_list
FROM survivors"""

FREQUENCY_INDEX_SQL = f"""
WITH {id_counts("raw_listings")}, {encoded("raw_listings", "id_counts")}
SELECT {expand_template("@", RAW_ID_COLUMNS)}, {expand_template("@_indexed", RAW_ID_COLUMNS)} FROM encoded"""

TOPIC_PUBLISH_SQL = COLLECTION_SCAN_SQL

TOPIC_SUBSCRIBE_SQL = """
SELECT msg_offset, sent_at, octet_length(msg_value) AS n_bytes
FROM listing_messages WHERE n_bytes > 0"""

SKIP_EMPTY_MESSAGES_SQL = f"SELECT msg_offset, n_bytes FROM ({TOPIC_SUBSCRIBE_SQL})"

JSON_DECODE_SQL = f"""
WITH {MESSAGES}
SELECT msg_offset, CASE WHEN reason IS NULL THEN review_id_indexed END AS review_id_indexed, reason
FROM decoded"""

PRICE_FEATURES_SQL = f"""
WITH {MESSAGES} SELECT msg_offset, {expand_template("coalesce(@, 0) AS @", PRICE_FEATURES)} FROM valid"""

PRICE_SCORE_SQL = f"""
WITH RECURSIVE {MESSAGES}, {scored("valid")}
SELECT msg_offset, review_id_indexed, prediction::FLOAT AS optimized_price FROM scored"""

STREAM_UPSERT_SQL = f"WITH {MESSAGES} {upsert_sql('SELECT * FROM valid')}"

TOKENIZE_SQL = f"SELECT review_id_indexed, {TOKENS} AS tokens FROM stored_listings"

HASHING_TF_SQL = f"""
SELECT review_id_indexed, bucket, term_count::DOUBLE AS term_count
FROM ({DESCRIPTION_VECTORS_SQL})"""

IDF_WEIGHT_SQL = (
    f"SELECT review_id_indexed, bucket, tfidf FROM ({DESCRIPTION_VECTORS_SQL})"
)

L2_NORMALIZE_SQL = (
    f"SELECT review_id_indexed, bucket, unit_weight FROM ({DESCRIPTION_VECTORS_SQL})"
)

COSINE_TO_ANCHOR_SQL = (
    f"SELECT * EXCLUDE (position) FROM ({ANCHOR_SIMILARITY_RANKING_SQL})"
)

RANK_TOP_K_SQL = """
SELECT product_id_indexed, review_id_indexed, optimized_price,
       (row_number() OVER (ORDER BY optimized_price DESC NULLS LAST, review_id_indexed))::INTEGER
           AS position
FROM search_index QUALIFY position <= 20"""
