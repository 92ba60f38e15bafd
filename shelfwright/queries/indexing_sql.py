"""DuckDB SQL equivalents of the index queries."""

from shelfwright.queries.common_sql import (
    LISTINGS,
    cleaning_ctes,
    expand_template,
    encoded,
    id_counts,
    matching_names_sql,
    scored,
)
from shelfwright.schemas import DOCUMENT_COLUMNS, LISTING_COLUMNS, RAW_ID_COLUMNS

FULL_REFRESH_SQL = f"""
WITH RECURSIVE {cleaning_ctes()}, {id_counts("survivors")}, {encoded("survivors", "id_counts")},
{scored("encoded")}
SELECT product_id_indexed, user_id_indexed, review_id_indexed, discounted_price, actual_price,
       rating, rating_count, discount_percentage, prediction::FLOAT AS optimized_price
FROM scored"""

KEYED_UPSERT_SQL = f"""
WITH {LISTINGS}
SELECT {expand_template("coalesce(u.@, i.@) AS @", LISTING_COLUMNS)}, optimized_price,
       CASE WHEN i.review_id_indexed IS NULL THEN 'inserted'
            WHEN {expand_template("coalesce(u.@, i.@) IS DISTINCT FROM i.@", LISTING_COLUMNS, " OR ")}
            THEN 'updated' ELSE 'unchanged' END AS action
FROM search_index i FULL JOIN listings u ON i.review_id_indexed = u.review_id_indexed"""

DELETE_BY_QUERY_SQL = f"""
SELECT {expand_template("@", LISTING_COLUMNS)}, optimized_price FROM search_index
WHERE (rating > 5 OR discounted_price > actual_price) IS NOT TRUE"""

PURGE_INDEXES_SQL = """
SELECT 'search_index' AS index_name, count(*) AS n_before, count(*) AS n_deleted,
       0::BIGINT AS n_after, 17 AS n_columns
FROM search_index
UNION ALL SELECT 'stored_listings', count(*), 0, count(*), 15 FROM stored_listings"""

INDEX_RECONCILIATION_SQL = f"""
WITH compared AS (
    SELECT coalesce(s.review_id_indexed, i.review_id_indexed) AS review_id_indexed,
           s.review_id_indexed IS NULL AS is_orphan, i.review_id_indexed IS NULL AS is_missing,
           {matching_names_sql("s.@ IS DISTINCT FROM i.@", sorted(DOCUMENT_COLUMNS))} AS differing,
           optimized_price
    FROM stored_listings s FULL JOIN search_index i ON s.review_id_indexed = i.review_id_indexed
)
SELECT review_id_indexed,
       CASE WHEN is_missing THEN 'missing' WHEN is_orphan THEN 'orphan'
            WHEN len(differing) > 0 THEN 'stale' WHEN optimized_price IS NULL THEN 'unscored'
       END AS status,
       CASE WHEN status = 'stale' THEN differing ELSE [] END AS differing_columns
FROM compared WHERE status IS NOT NULL"""

INDEX_BACKFILL_SQL = f"""
WITH RECURSIVE {scored("stored_listings")}
SELECT review_id_indexed, product_id_indexed, discounted_price, optimized_price, false AS backfilled
FROM search_index
UNION ALL
SELECT review_id_indexed, product_id_indexed, discounted_price, prediction::FLOAT, true
FROM scored ANTI JOIN search_index USING (review_id_indexed)"""

RESCORE_INDEX_SQL = f"""
WITH RECURSIVE {scored("search_index")}
SELECT review_id_indexed, optimized_price AS previous_price, prediction::FLOAT AS optimized_price
FROM scored"""

RESTORE_RAW_IDS_SQL = """
SELECT review_id_indexed, product_id, user_id, review_id, optimized_price
FROM search_index LEFT JOIN product_dictionary USING (product_id_indexed)
LEFT JOIN user_dictionary USING (user_id_indexed)
LEFT JOIN review_dictionary USING (review_id_indexed)"""

RENUMBER_INDEX_SQL = f"""
WITH {cleaning_ctes()}, {id_counts("survivors")},
named AS (
    SELECT * EXCLUDE ({expand_template("@_indexed", RAW_ID_COLUMNS)})
    FROM search_index LEFT JOIN product_dictionary USING (product_id_indexed)
    LEFT JOIN user_dictionary USING (user_id_indexed)
    LEFT JOIN review_dictionary USING (review_id_indexed)
),
{encoded("named", "id_counts")}
SELECT {expand_template("@", LISTING_COLUMNS)}, optimized_price
FROM encoded WHERE review_id_indexed IS NOT NULL"""

_COLUMN_COVERAGE_TEMPLATE = """
SELECT '@_id' AS id_column, count(entry) AS n_entries, count(*) - count(used) AS n_unused,
       count(*) - count(entry) AS n_unknown
FROM (SELECT @_id_indexed AS entry FROM @_dictionary)
FULL JOIN (SELECT @_id_indexed AS used FROM stored_listings
           UNION SELECT @_id_indexed FROM search_index) ON entry = used
WHERE coalesce(entry, used) IS NOT NULL HAVING count(*) > 0"""

DICTIONARY_COVERAGE_SQL = expand_template(
    _COLUMN_COVERAGE_TEMPLATE, ("product", "user", "review"), " UNION ALL "
)
