"""Grouping, tagging and recommending products."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.operators.word_votes import VOTE_SCHEMA
from shelfwright.plans import catalogue
from shelfwright.plans.recommendations import (
    RATING_MODEL_SCHEMA,
    predict_ratings,
    recommend_products,
)
from shelfwright.queries.workspace import Workspace


def product_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five highest-weighted keywords from each product's description."""
    return catalogue.extract_keywords(Workspace(spark, data_dir).listings)


def similar_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all product pairs with near-duplicate descriptions, such as variants and relistings."""
    return catalogue.find_similar_pairs(Workspace(spark, data_dir).listings)


def similar_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components linked by near-duplicate descriptions."""
    return catalogue.group_similar_descriptions(Workspace(spark, data_dir).listings)


def product_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that share reviews in the raw export; these links are lost on load."""
    return catalogue.find_variant_groups(Workspace(spark, data_dir).export)


def description_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into eight clusters by description vector and save the centroids."""
    workspace = Workspace(spark, data_dir)
    centroid_table = workspace.new_table("centres", catalogue.CENTROID_SCHEMA)
    return catalogue.cluster_descriptions(workspace.listings, centroid_table)


def department_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's actual department and the one predicted from its description."""
    workspace = Workspace(spark, data_dir)
    model_table = workspace.new_table("classifier", VOTE_SCHEMA)
    return catalogue.predict_departments(workspace.listings, model_table).predictions


def user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each user ten products they have not reviewed, using matrix factorization."""
    return recommend_products(Workspace(spark, data_dir).listings)


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the stars for every rating using biased matrix factorization."""
    workspace = Workspace(spark, data_dir)
    return predict_ratings(
        workspace.ratings, workspace.new_table("model", RATING_MODEL_SCHEMA)
    ).predictions
