"""Dashboard metrics computed from the search index."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans import dashboards
from shelfwright.queries.workspace import Workspace


def category_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate discounted and optimized prices at every level of the category hierarchy."""
    return dashboards.category_rollup(Workspace(spark, data_dir).index_documents)


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per product, including its exact median price."""
    return dashboards.product_summary(Workspace(spark, data_dir).index_documents)


def repricing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top 20 products by relative gap to the optimized price."""
    return dashboards.repricing_candidates(Workspace(spark, data_dir).index_documents)


def discount_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin reviews by discount and rating for a heat map."""
    return dashboards.discount_rating_histogram(
        Workspace(spark, data_dir).index_documents
    )


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's review statistics and most reviewed department."""
    return dashboards.user_activity(Workspace(spark, data_dir).index_documents)


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of discounted and optimized prices per department."""
    return dashboards.price_percentiles(Workspace(spark, data_dir).index_documents)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews priced far from their product's median, most likely due to parsing errors."""
    return dashboards.price_outliers(Workspace(spark, data_dir).index_documents)
