"""DuckDB SQL equivalents of the queries that use the saved price model."""

from shelfwright.queries.common_sql import (
    DEPARTMENT,
    MESSAGES,
    PRODUCTS,
    expand_template,
    scored,
)
from shelfwright.schemas import PRICE_FEATURES

PRICE_SCORE_BATCH_SQL = f"""
WITH RECURSIVE {scored("stored_listings")}
SELECT review_id_indexed, {expand_template("coalesce(@, 0) AS @", PRICE_FEATURES)},
       prediction::FLOAT AS optimized_price
FROM scored"""

PRICE_MODEL_ERROR_SQL = f"""
WITH RECURSIVE {scored("stored_listings")}
SELECT {DEPARTMENT} AS department, count(*) AS n_reviews, avg(discounted_price) AS avg_price,
       avg(prediction) AS avg_prediction, avg(abs(prediction - discounted_price)) AS mae,
       sqrt(avg((prediction - discounted_price) ** 2)) AS rmse
FROM scored WHERE discounted_price IS NOT NULL GROUP BY ALL"""

DISCOUNT_SWEEP_SQL = f"""
WITH RECURSIVE {PRODUCTS},
trials AS (
    SELECT * REPLACE (unnest(range(0, 100, 10))::INTEGER AS discount_percentage) FROM products
),
{scored("trials")}
SELECT product_id_indexed, discount_percentage AS trial_discount,
       prediction::FLOAT AS optimized_price
FROM scored"""

_FEATURE_DRIFT_TEMPLATE = """
SELECT '@' AS feature, count(*) FILTER (is_stored AND @ IS NULL) AS n_stored_absent,
       count(*) FILTER (NOT is_stored AND @ IS NULL) AS n_message_absent, max(gap) AS max_cdf_gap
FROM (
    SELECT *, abs(count(*) FILTER (is_stored) OVER up_to / (FROM n_stored)
                  - count(*) FILTER (NOT is_stored) OVER up_to / (FROM n_sent)) AS gap
    FROM (SELECT @, true AS is_stored FROM stored_listings UNION ALL SELECT @, false FROM valid)
    WINDOW up_to AS (ORDER BY coalesce(@, 0))
)"""

PRICE_FEATURE_DRIFT_SQL = f"""
WITH {MESSAGES},
n_stored AS (SELECT nullif(count(*), 0) FROM stored_listings),
n_sent AS (SELECT nullif(count(*), 0) FROM valid)
{expand_template(_FEATURE_DRIFT_TEMPLATE, PRICE_FEATURES, " UNION ALL ")}"""

_MISSING_FEATURE_TEMPLATE = (
    "SELECT * REPLACE (NULL AS @), '@' FROM stored_listings WHERE @ IS NOT NULL"
)

MISSING_FEATURE_IMPACT_SQL = f"""
WITH RECURSIVE trials AS (
    SELECT *, NULL AS feature FROM stored_listings
    UNION ALL {expand_template(_MISSING_FEATURE_TEMPLATE, PRICE_FEATURES, " UNION ALL ")}
),
{scored("trials")}
SELECT p.feature, count(*) AS n_reviews, avg(p.prediction - w.prediction) AS avg_shift,
       avg(abs(p.prediction - w.prediction)) AS avg_absolute_shift
FROM scored p JOIN scored w USING (review_id_indexed)
WHERE p.feature IS NOT NULL AND w.feature IS NULL GROUP BY p.feature"""
