"""Summaries of the search index for a pricing dashboard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from shelfwright.functions.compare import round_score
from shelfwright.functions.parsing import CATEGORY_SEPARATOR, department
from shelfwright.operators.dedup import deduplicate_products
from shelfwright.operators.joins import lookup
from shelfwright.operators.ordering import rank_top_k, running_totals
from shelfwright.schemas import PRODUCT_COL, REVIEW_COL, USER_COL
from shelfwright.scratch import materialize

PRICE_COLUMNS = ("discounted_price", "optimized_price")


def category_rollup(documents: DataFrame) -> DataFrame:
    """Roll up review and product counts, mean prices and mean rating at every category level."""
    measures = (*PRICE_COLUMNS, "rating")
    # Pre-aggregate per product so that only partial aggregates are exploded across levels.
    products = documents.groupBy("category_list", PRODUCT_COL).agg(
        count("*").alias("n_reviews"),
        *(F.sum(name).alias(f"sum_{name}") for name in measures),
        *(count(name).alias(f"n_{name}") for name in measures),
    )
    levels = products.select("*", posexplode("category_list"))
    depth = col("pos") + 1
    path = array_join(F.slice("category_list", 1, depth), CATEGORY_SEPARATOR, "")
    return levels.groupBy(depth.alias("depth"), path.alias("path")).agg(
        F.sum("n_reviews").alias("n_reviews"),
        count_distinct(PRODUCT_COL).alias("n_products"),
        *(
            try_divide(F.sum(f"sum_{n}"), F.sum(f"n_{n}")).alias(f"avg_{n}")
            for n in measures
        ),
    )


def product_summary(documents: DataFrame) -> DataFrame:
    """Return one row per product with its name, review and user counts, and price statistics."""
    reviews = documents.filter(isnotnull(PRODUCT_COL))
    name_sort_key = when(isnotnull("product_name"), col(REVIEW_COL))
    products = reviews.groupBy(PRODUCT_COL).agg(
        min_by("product_name", name_sort_key).alias("product_name"),
        count("*").alias("n_reviews"),
        count_distinct(USER_COL).alias("n_users"),
        F.min("discounted_price").alias("min_price"),
        F.max("discounted_price").alias("max_price"),
        avg("optimized_price").alias("avg_optimized_price"),
    )
    *leading_cols, max_price_col, avg_price_col = products.columns
    summary = products.join(_median_prices(reviews), PRODUCT_COL, "left")
    return summary.select(*leading_cols, "median_price", max_price_col, avg_price_col)


def price_outliers(documents: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return reviews priced above `median * factor` or below `median / factor` for their product."""
    prices = documents.select(REVIEW_COL, PRODUCT_COL, "discounted_price")
    with_median = lookup(
        prices, materialize(_median_prices(prices), "medians"), PRODUCT_COL, "inner"
    )
    price = col("discounted_price").cast("double")
    median = col("median_price")
    outliers = with_median.filter((price > factor * median) | (factor * price < median))
    return outliers.select(*prices.columns, "median_price")


def _median_prices(reviews: DataFrame) -> DataFrame:
    """Compute the exact median price per product.

    Avoids Spark's `median`, which would buffer all of a product's prices in one task.
    """
    prices = reviews.selectExpr(
        PRODUCT_COL, "double(discounted_price) AS price"
    ).dropna()
    counts = prices.groupBy(PRODUCT_COL, "price").agg(count("*").alias("n"))
    cumulative = running_totals(counts, ["price"], ["n"], group=[PRODUCT_COL])
    median_rows = cumulative.filter(
        "n_in_all BETWEEN 2 * (n_so_far - n) AND 2 * n_so_far"
    )
    return median_rows.groupBy(PRODUCT_COL).agg(avg("price").alias("median_price"))


def repricing_candidates(documents: DataFrame, k: int = 20) -> DataFrame:
    """Return each department's top `k` products by relative gap from discounted to optimized price."""
    valid = documents.dropna(subset=[PRODUCT_COL, "optimized_price"]).filter(
        "discounted_price > 0"
    )
    discounted, optimized = (col(name).cast("double") for name in PRICE_COLUMNS)
    products = deduplicate_products(
        valid, department().alias("department"), *PRICE_COLUMNS
    )
    gaps = products.withColumn("gap", (optimized - discounted) / discounted)
    ranked = rank_top_k(
        gaps, [round_score(F.abs("gap")).desc(), PRODUCT_COL], k, group=["department"]
    )
    return ranked.select("department", "position", PRODUCT_COL, *PRICE_COLUMNS, "gap")


def discount_rating_histogram(documents: DataFrame) -> DataFrame:
    """Count reviews, products and underpriced reviews per discount and rating bucket.

    Null and out-of-range values go to bucket -1.
    """

    def bucketize(name: str, width: int, max_value: int) -> Column:
        lower_bound = floor(col(name) / width) * width
        return (
            when(col(name).between(0, max_value), lower_bound).otherwise(-1).cast("int")
        )

    return documents.groupBy(
        bucketize("discount_percentage", 10, 100).alias("discount_band"),
        bucketize("rating", 1, 5).alias("rating_band"),
    ).agg(
        count("*").alias("n_reviews"),
        count_distinct(PRODUCT_COL).alias("n_products"),
        count_if(col("optimized_price") > col("discounted_price")).alias(
            "n_underpriced"
        ),
    )


def user_activity(documents: DataFrame) -> DataFrame:
    """Return each user's review and product counts, mean rating and most-reviewed department."""
    reviews = documents.filter(isnotnull(USER_COL))
    totals = reviews.groupBy(USER_COL).agg(
        count("*").alias("n_reviews"),
        count_distinct(PRODUCT_COL).alias("n_products"),
        avg("rating").alias("avg_rating"),
    )
    department_counts = reviews.groupBy(
        USER_COL, department().alias("department")
    ).count()
    top_department = min_by("department", struct(-col("count"), "department")).alias(
        "top_department"
    )
    return totals.join(
        department_counts.groupBy(USER_COL).agg(top_department), USER_COL
    )


def price_percentiles(
    documents: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of both prices per department, using mergeable sketches (0.01% rank error)."""
    prices = documents.select(department().alias("department"), *PRICE_COLUMNS)
    unpivoted = prices.unpivot(
        "department", list(PRICE_COLUMNS), "measure", "price"
    ).dropna()
    aggregated = unpivoted.groupBy("department", "measure").agg(
        count("*").alias("n_values"),
        lit(list(percentiles)).alias("percentile"),
        percentile_approx("price", [p / 100 for p in percentiles], 10_000).alias(
            "price"
        ),
    )
    points = explode(arrays_zip("percentile", "price"))
    return aggregated.withColumn("point", points).select(
        "department", "measure", "point.percentile", "n_values", "point.price"
    )
