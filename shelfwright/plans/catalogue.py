"""Catalogue analysis: keywords, variants, near-duplicate groups, clusters and departments."""

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    equal_null,
    isnotnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType

from shelfwright.functions.compare import round_score
from shelfwright.functions.parsing import department
from shelfwright.functions.vectors import distance, mean_vector
from shelfwright.operators.components import connected_components, label_groups
from shelfwright.operators.dedup import deduplicate_products
from shelfwright.operators.hashed_vectors import DEFAULT_BUCKETS
from shelfwright.operators.joins import lookup
from shelfwright.operators.near_duplicates import NearDuplicates
from shelfwright.operators.ordering import rank_top_k
from shelfwright.operators.word_index import WordIndex
from shelfwright.operators.word_votes import fit_votes, predict_labels
from shelfwright.plans.similarity import build_product_vectors
from shelfwright.schemas import DESCRIPTION_COL, PRODUCT_COL, record
from shelfwright.scratch import materialize
from shelfwright.sources.tables import Table

log = logging.getLogger(__name__)

NEAR_DUPLICATE_THRESHOLD = 0.9

CENTROID_SCHEMA = record(
    cluster=IntegerType(), n_products=LongType(), centre=ArrayType(DoubleType())
)
# A k-means run that produces an empty cluster is retried with a different seed.
MAX_CLUSTERING_ATTEMPTS = 5


def extract_keywords(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return each product's top `k` words by TF-IDF weight."""
    weights = WordIndex.of_products(listings).weights()
    ranked = rank_top_k(
        weights, [round_score("weight").desc(), "word"], k, group=[PRODUCT_COL]
    )
    return ranked.select(PRODUCT_COL, "position", "word", "weight")


def _build_near_duplicates(listings: DataFrame, threshold: float) -> NearDuplicates:
    weights = WordIndex.of_products(listings).weights()
    text_weights = weights.withColumnsRenamed(
        {PRODUCT_COL: "id", "n_products": "n_texts"}
    )
    return NearDuplicates(text_weights, threshold)


def find_similar_pairs(
    listings: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return all product pairs whose descriptions have a cosine similarity of at least `threshold`."""
    pairs = _build_near_duplicates(listings, threshold).pairs()
    return pairs.toDF("product_a", "product_b", "similarity")


def group_similar_descriptions(
    listings: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Group products into connected components linked by near-duplicate descriptions."""
    components = materialize(
        _build_near_duplicates(listings, threshold).groups(), "families"
    )
    return label_groups(listings.select(PRODUCT_COL).distinct(), components)


def find_variant_groups(export: DataFrame) -> DataFrame:
    """Group products into connected components linked by shared reviews.

    Each review links its products to its lowest product id, which avoids generating all pairs.
    """
    review_products = export.select("review_id", "product_id").filter(
        isnotnull("product_id")
    )
    by_review = review_products.dropna().groupBy("review_id")
    id_ranges = by_review.agg(
        F.min("product_id").alias("a"), F.max("product_id").alias("greatest")
    )
    shared_reviews = materialize(
        id_ranges.filter("a != greatest").drop("greatest"), "shared-reviews"
    )
    edges = lookup(
        review_products.dropna().toDF("review_id", "b"),
        shared_reviews,
        "review_id",
        "inner",
    )
    components = connected_components(edges.filter("a != b"))
    return label_groups(review_products.select("product_id").distinct(), components)


def cluster_descriptions(
    listings: DataFrame, centroids: Table, n_clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Return each product's k-means `cluster` and centroid `distance`, and overwrite `centroids`."""
    clustered = _k_means(
        materialize(build_product_vectors(listings), "vectors"), n_clusters, seed
    )
    centroid = mean_vector("vector", DEFAULT_BUCKETS)
    centroids.replace(
        clustered.groupBy("cluster")
        .agg(count("*"), centroid)
        .toDF(*CENTROID_SCHEMA.names)
    )
    # Safe to broadcast: there is one row per cluster and the cluster count is fixed.
    return clustered.join(broadcast(centroids.read()), "cluster").select(
        col("id").alias(PRODUCT_COL),
        "cluster",
        distance("vector", "centre").alias("distance"),
    )


def _k_means(vectors: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Add a `cluster` column, capping `n_clusters` at the number of distinct vectors."""
    # Cast to single precision so that vectors differing only by rounding error count as one point.
    float_vector = col("vector").cast("array<float>")
    k = min(n_clusters, vectors.select(xxhash64(float_vector)).distinct().count())
    if k < 2:
        return vectors.withColumn("cluster", lit(0))
    # MLlib fails if its initial sampling finds fewer than k points; each step finds at least one.
    k_means = KMeans(predictionCol="cluster", k=k, initSteps=k, maxIter=100, tol=5e-3)
    features = vectors.withColumn("features", array_to_vector(float_vector))
    for attempt in range(MAX_CLUSTERING_ATTEMPTS):
        model = k_means.setSeed(seed + attempt).fit(features)
        if all(model.summary.clusterSizes):
            return model.transform(features)
    raise ValueError(
        f"k-means keeps leaving one of {k} clusters empty; choose another seed"
    )


class DepartmentReport(NamedTuple):
    """Department predictions for all products, and the accuracy on the test set."""

    predictions: DataFrame
    test_accuracy: float | None


def predict_departments(listings: DataFrame, model: Table) -> DepartmentReport:
    """Train a word-vote classifier on descriptions, save it to `model` and predict departments.

    Products whose id is divisible by 5 are held out as the test set.
    """
    products = deduplicate_products(
        listings, department().alias("department"), DESCRIPTION_COL
    )
    split = (
        when(col("department") == "", "unlabelled")
        .when(col(PRODUCT_COL) % 5 == 0, "test")
        .otherwise("train")
    )
    products = materialize(products.withColumn("role", split), "products")
    model.replace(
        fit_votes(products.filter("role = 'train'"), DESCRIPTION_COL, "department")
    )

    labels = predict_labels(products, PRODUCT_COL, DESCRIPTION_COL, model.read())
    labels = labels.withColumnRenamed("label", "predicted_department")
    predictions = materialize(
        products.drop(DESCRIPTION_COL).join(labels, PRODUCT_COL), "departments"
    )
    is_correct = equal_null("department", "predicted_department").cast("int")
    accuracy = predictions.filter("role = 'test'").agg(avg(is_correct)).first()[0]
    log.info("department accuracy on test products: %s", accuracy)
    return DepartmentReport(predictions, accuracy)
