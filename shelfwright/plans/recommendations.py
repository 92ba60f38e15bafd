"""Product recommendation and rating prediction using matrix factorization."""

import logging
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    array_size,
    avg,
    coalesce,
    col,
    count,
    lit,
    sqrt,
    transform,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType

from shelfwright.functions.vectors import array_sum
from shelfwright.operators.factorization import MatrixSide, gram_matrix
from shelfwright.operators.joins import lookup, lookup_columns
from shelfwright.operators.neighbours import find_neighbours_by_norm
from shelfwright.operators.projection import create_literal_df, union_all
from shelfwright.schemas import PRODUCT_COL, USER_COL, record
from shelfwright.scratch import materialize
from shelfwright.sources.tables import Table

log = logging.getLogger(__name__)

RECOMMENDATION_SCHEMA = record(
    user_id_indexed=LongType(),
    position=IntegerType(),
    product_id_indexed=LongType(),
    score=DoubleType(),
)
# `side` is the name of an id column, or "mean" for the single row that holds the global mean. A
# user or product vector is its bias followed by its latent factors.
RATING_MODEL_SCHEMA = record(
    side=StringType(), id=LongType(), vector=ArrayType(DoubleType())
)

# Extra confidence given to an observed review, and the popularity prior's weight in reviews.
CONFIDENCE = 3.0
PRIOR_REVIEWS = 5
# L2 regularization for the implicit-feedback factors and the rating model's biases and factors.
INTEREST_PENALTY = 15.0
BIAS_PENALTY, TASTE_PENALTY = 2.0, 5.0


def recommend_products(
    listings: DataFrame,
    k: int = 10,
    rank: int = 12,
    n_iterations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Recommend to each user the top `k` products they have not reviewed, ranked by score.

    A listing's rating is the product average, not the user's own, so reviews are treated as
    implicit feedback (Hu, Koren and Volinsky, ICDM 2008). The score blends the factorization with
    popularity (the share of users who reviewed the product), which gets more weight for users with
    fewer reviews. Top products come from an index, since scoring all pairs does not scale.
    """
    pairs = listings.select(USER_COL, PRODUCT_COL).dropna()
    interactions = materialize(pairs.groupBy(USER_COL, PRODUCT_COL).count(), "matrix")
    if interactions.isEmpty():
        return create_literal_df(listings.sparkSession, [], RECOMMENDATION_SCHEMA)
    by_user = MatrixSide(interactions, USER_COL, PRODUCT_COL)
    by_product = MatrixSide(interactions, PRODUCT_COL, USER_COL)

    def solve_factors(side: MatrixSide, fixed_factors: DataFrame) -> DataFrame:
        # The Gram matrix accounts for all unobserved user-product pairs.
        prior = gram_matrix(fixed_factors, rank) + INTEREST_PENALTY * np.eye(rank)
        extra_confidence = CONFIDENCE * col("count")
        return side.solve(
            fixed_factors, col("vector"), extra_confidence, extra_confidence + 1, prior
        )

    user_factors = solve_factors(by_user, by_product.random_factors(rank, seed))
    product_factors = solve_factors(by_product, user_factors)
    for _ in range(1, n_iterations):
        user_factors = solve_factors(by_user, product_factors)
        product_factors = solve_factors(by_product, user_factors)

    blend_weight = col("n_entries") / (col("n_entries") + PRIOR_REVIEWS)
    scaled_factors = transform(
        "vector", lambda value: value * blend_weight / (1 + CONFIDENCE)
    )
    popularity = col("n_entries") / by_user.sizes.count()
    queries = user_factors.join(by_user.sizes, "id").select(
        "id", array_append(scaled_factors, 1 - blend_weight)
    )
    candidates = product_factors.join(by_product.sizes, "id")
    candidates = candidates.select("id", array_append("vector", popularity))
    queries, candidates = (
        materialize(df.toDF("id", "vector"), "vectors") for df in (queries, candidates)
    )
    excluded_pairs = interactions.select(USER_COL, PRODUCT_COL).toDF("probe", "member")
    neighbours = find_neighbours_by_norm(queries, candidates, k, excluded_pairs)
    neighbours = neighbours.select("probe", "position", "member", "similarity")
    return neighbours.toDF(*RECOMMENDATION_SCHEMA.names)


class RatingReport(NamedTuple):
    """Rating predictions, with the test RMSE of the model and of the product-mean baseline."""

    predictions: DataFrame
    test_rmse: float | None
    baseline_rmse: float | None


def predict_ratings(
    ratings: DataFrame,
    model_table: Table,
    rank: int = 4,
    n_iterations: int = 4,
    seed: int = 0,
) -> RatingReport:
    """Train a rating model, save it to `model_table`, and add `role` and `predicted_stars`.

    Ratings whose `stars` is null or outside 1 to 5 are unlabelled. Labelled ratings whose
    `rating_id` is divisible by 5 are held out as the test set.
    """
    role = (
        when(~col("stars").between(1, 5).eqNullSafe(True), "unlabelled")
        .when(col("rating_id") % 5 == 0, "test")
        .otherwise("train")
    )
    ratings = ratings.withColumn("role", role)
    train_df = ratings.filter("role = 'train'")
    global_mean = train_df.agg(avg("stars")).first()[0]
    model_table.replace(_fit_ratings(train_df, global_mean, rank, n_iterations, seed))
    predictions = materialize(
        predict_stars(ratings, model_table.read()), "predicted-stars"
    )

    def rmse(prediction: Column) -> Column:
        return sqrt(avg(F.pow(prediction - col("stars"), 2)))

    product_means = materialize(
        train_df.groupBy(PRODUCT_COL).agg(avg("stars").alias("usual")), "product-means"
    )
    test_df = lookup(predictions.filter("role = 'test'"), product_means, PRODUCT_COL)
    prediction_cols = col("predicted_stars"), coalesce("usual", lit(global_mean))
    errors = test_df.agg(*map(rmse, prediction_cols)).first()
    log.info(
        "root mean squared error on test ratings: %s, of the product means: %s", *errors
    )
    return RatingReport(predictions, *errors)


def predict_stars(pairs: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_stars`. Unknown or null users and products get zero bias and factors."""
    global_mean = model.filter("side = 'mean'").first()["vector"][0]
    vectors = {
        side: model.filter(col("side") == side)
        .select("id", "vector")
        .toDF(side, vector_col)
        for side, vector_col in ((USER_COL, "_user"), (PRODUCT_COL, "_product"))
    }
    dot_product_terms = zip_with(
        _factors("_user"), _factors("_product"), lambda a, b: a * b
    )
    components = col("_user")[0], col("_product")[0], array_sum(dot_product_terms)
    stars = lit(global_mean).cast("double") + sum(map(zeroifnull, components))
    clamped = when(stars < 1, 1.0).when(stars > 5, 5.0).otherwise(stars)
    return lookup_columns(pairs, vectors).select(
        *pairs.columns, clamped.alias("predicted_stars")
    )


def _factors(vector_col: str) -> Column:
    return F.slice(vector_col, 2, array_size(vector_col))


def _fit_ratings(
    train_df: DataFrame,
    global_mean: float | None,
    rank: int,
    n_iterations: int,
    seed: int,
) -> DataFrame:
    mean_df = create_literal_df(
        train_df.sparkSession, [("mean", None, [global_mean])], RATING_MODEL_SCHEMA
    )
    if global_mean is None:
        return mean_df
    pairs = train_df.dropna(subset=[USER_COL, PRODUCT_COL]).groupBy(
        USER_COL, PRODUCT_COL
    )
    entries = materialize(
        pairs.agg(count("*").alias("n"), avg("stars").alias("stars")), "matrix"
    )
    sides = {
        USER_COL: MatrixSide(entries, USER_COL, PRODUCT_COL),
        PRODUCT_COL: MatrixSide(entries, PRODUCT_COL, USER_COL),
    }
    prior = np.diag([BIAS_PENALTY] + [TASTE_PENALTY] * rank)
    features = array_prepend(_factors("vector"), 1.0)
    weight = col("n")
    weighted_residual = weight * (col("stars") - global_mean - col("vector")[0])

    initial_factors = sides[PRODUCT_COL].random_factors(rank, seed)
    vectors = {
        PRODUCT_COL: initial_factors.withColumn("vector", array_prepend("vector", 0.0))
    }
    for target_side, fixed_side in (
        (USER_COL, PRODUCT_COL),
        (PRODUCT_COL, USER_COL),
    ) * n_iterations:
        vectors[target_side] = sides[target_side].solve(
            vectors[fixed_side], features, weight, weighted_residual, prior
        )
    return union_all(
        [mean_df, *(df.withColumn("side", lit(side)) for side, df in vectors.items())]
    )
