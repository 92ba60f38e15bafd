"""DuckDB reference SQL for the export audits."""

from shelfwright.queries.common_sql import (
    DICTIONARIES,
    cleaning_ctes,
    expand_template,
    id_counts,
    matching_names_sql,
)
from shelfwright.schemas import EXPORT_COLUMNS, NUMERIC_COLUMNS, REQUIRED_COLUMNS

_COMPARED_COLUMNS = [name for name in REQUIRED_COLUMNS if name != "review_id"]

RAW_COLUMN_PROFILE_SQL = expand_template(
    """
SELECT '@' AS column_name, count(*) - count(@) AS n_null, count(*) FILTER (@ = '') AS n_empty,
       count(DISTINCT @) AS n_distinct, max(length(@))::INTEGER AS max_length,
       count(*) FILTER (regexp_full_match(@, '-?[0-9]+')) AS n_integer,
       count(*) FILTER (regexp_full_match(@, '-?[0-9]+[.][0-9]+')) AS n_decimal,
       CASE WHEN count(@) = 0 THEN 'string' WHEN n_integer = count(@) THEN 'integer'
            WHEN n_integer + n_decimal = count(@) THEN 'decimal' ELSE 'string' END AS inferred_type
FROM raw_listings""",
    EXPORT_COLUMNS,
    " UNION ALL ",
)

NUMBER_PARSE_AUDIT_SQL = f"""
WITH {cleaning_ctes()},
cells (column_name, text, value) AS (
    {expand_template("SELECT '@', raw.@, @::DOUBLE FROM parsed", NUMERIC_COLUMNS, " UNION ALL ")}
)
SELECT column_name,
       CASE WHEN text IS NULL THEN 'missing' WHEN value IS NULL THEN 'unreadable'
            WHEN regexp_full_match(text, '₹?[0-9]+((,[0-9]{{2,3}})*,[0-9]{{3}})?([.][0-9]+)?%?')
                 AND NOT (column_name = 'rating_count' AND contains(text, '.')) THEN 'plain'
            ELSE 'suspect' END AS outcome,
       count(*) AS n_values, min(value) AS min_value, max(value) AS max_value
FROM cells GROUP BY ALL"""

DUPLICATE_REVIEW_CONFLICTS_SQL = f"""
SELECT review_id, count(*) AS n_rows, count(DISTINCT [{expand_template("@", _COMPARED_COLUMNS)}]) AS n_versions,
       count(DISTINCT product_id) AS n_products,
       {matching_names_sql("count(DISTINCT [@]) > 1", _COMPARED_COLUMNS)} AS differing_columns
FROM raw_listings WHERE review_id IS NOT NULL GROUP BY review_id HAVING n_versions > 1"""

HEAVY_IDS_SQL = f"""
WITH {id_counts("raw_listings")}
SELECT id_column, raw_id, n_rows, (sum(n_rows) OVER (PARTITION BY id_column))::BIGINT AS n_values
FROM id_counts QUALIFY 100 * n_rows >= n_values"""

ID_DRIFT_SQL = f"""
WITH {cleaning_ctes()}, {id_counts("survivors")}, {DICTIONARIES}
SELECT c.id_column, c.raw_id, c.id_index AS new_index, known.id_index AS old_index,
       holder.raw_id AS previous_owner
FROM id_counts c
LEFT JOIN dictionaries known ON known.id_column = c.id_column AND known.raw_id = c.raw_id
LEFT JOIN dictionaries holder ON holder.id_column = c.id_column AND holder.id_index = c.id_index"""

EXPORT_CHANGE_REPORT_SQL = f"""
WITH {cleaning_ctes()},
named AS (SELECT * FROM stored_listings JOIN review_dictionary USING (review_id_indexed)),
compared AS (
    SELECT coalesce(o.review_id, n.review_id) AS review_id,
           CASE WHEN o.review_id IS NULL THEN 'added' WHEN n.review_id IS NULL THEN 'removed'
                ELSE 'changed' END AS status,
           {matching_names_sql("o.@ IS DISTINCT FROM n.@", sorted(NUMERIC_COLUMNS))} AS changed_columns,
           o.discounted_price AS old_price, n.discounted_price AS new_price
    FROM named o FULL JOIN survivors n ON o.review_id = n.review_id
)
SELECT * REPLACE (CASE WHEN status = 'changed' THEN changed_columns ELSE [] END AS changed_columns)
FROM compared WHERE status != 'changed' OR len(changed_columns) > 0"""

# The exact counts that `approx_distinct_ids` estimates.
DISTINCT_IDS_SQL = """
SELECT grouping(name) = 1 AS is_total, coalesce(name, '') AS department, count(*) AS n_rows,
       count(DISTINCT product_id) AS n_products, count(DISTINCT user_id) AS n_users,
       count(DISTINCT review_id) AS n_reviews
FROM (SELECT *, split_part(coalesce(category, ''), '|', 1) AS name FROM raw_listings)
GROUP BY ROLLUP (name) ORDER BY is_total, department"""
