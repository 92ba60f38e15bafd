"""DuckDB SQL equivalents of the exact (non-approximate) dashboard queries."""

from shelfwright.queries.common_sql import DEPARTMENT

CATEGORY_PRICE_ROLLUP_SQL = """
WITH levels AS (SELECT *, generate_subscripts(category_list, 1)::INTEGER AS depth FROM search_index)
SELECT depth, array_to_string([coalesce(name, '') FOR name IN category_list[:depth]], '|') AS path,
       count(*) AS n_reviews, count(DISTINCT product_id_indexed) AS n_products,
       avg(discounted_price) AS avg_discounted_price, avg(optimized_price) AS avg_optimized_price,
       avg(rating) AS avg_rating
FROM levels GROUP BY ALL"""

PRODUCT_SUMMARY_SQL = """
SELECT product_id_indexed, arg_min(product_name, review_id_indexed) AS product_name,
       count(*) AS n_reviews, count(DISTINCT user_id_indexed) AS n_users,
       min(discounted_price) AS min_price, median(discounted_price::DOUBLE) AS median_price,
       max(discounted_price) AS max_price, avg(optimized_price) AS avg_optimized_price
FROM search_index WHERE product_id_indexed IS NOT NULL GROUP BY product_id_indexed"""

REPRICING_CANDIDATES_SQL = f"""
WITH products AS (
    SELECT *, {DEPARTMENT} AS department,
           (optimized_price::DOUBLE - discounted_price::DOUBLE) / discounted_price::DOUBLE AS gap
    FROM search_index
    WHERE product_id_indexed IS NOT NULL AND optimized_price IS NOT NULL AND discounted_price > 0
    QUALIFY row_number() OVER (PARTITION BY product_id_indexed ORDER BY review_id_indexed) = 1
)
SELECT department, (row_number() OVER (
           PARTITION BY department ORDER BY round(abs(gap), 9) DESC, product_id_indexed
       ))::INTEGER AS position, product_id_indexed, discounted_price, optimized_price, gap
FROM products QUALIFY position <= 20"""

DISCOUNT_RATING_HISTOGRAM_SQL = """
SELECT CASE WHEN discount_percentage BETWEEN 0 AND 100
            THEN floor(discount_percentage)::INTEGER // 10 * 10 ELSE -1 END AS discount_band,
       CASE WHEN rating BETWEEN 0 AND 5 THEN floor(rating)::INTEGER ELSE -1 END AS rating_band,
       count(*) AS n_reviews, count(DISTINCT product_id_indexed) AS n_products,
       count(*) FILTER (optimized_price > discounted_price) AS n_underpriced
FROM search_index GROUP BY ALL"""

REVIEWER_ACTIVITY_SQL = f"""
WITH reviews AS (
    SELECT *, {DEPARTMENT} AS department,
           count(*) OVER (PARTITION BY user_id_indexed, department) AS n_in_department
    FROM search_index WHERE user_id_indexed IS NOT NULL
)
SELECT user_id_indexed, count(*) AS n_reviews, count(DISTINCT product_id_indexed) AS n_products,
       avg(rating) AS avg_rating,
       first(department ORDER BY n_in_department DESC, department) AS top_department
FROM reviews GROUP BY user_id_indexed"""

PRICE_OUTLIERS_SQL = """
SELECT review_id_indexed, product_id_indexed, discounted_price,
       median(discounted_price::DOUBLE) OVER (PARTITION BY product_id_indexed) AS median_price
FROM search_index WHERE product_id_indexed IS NOT NULL
QUALIFY discounted_price > 3 * median_price OR 3 * discounted_price::DOUBLE < median_price"""
