"""Price model scoring, error analysis, sensitivity analysis and feature drift monitoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType

from shelfwright.functions.compare import matching_condition_names
from shelfwright.functions.parsing import department
from shelfwright.operators.dedup import deduplicate_products
from shelfwright.operators.forest import PriceForest, price_features
from shelfwright.operators.ordering import running_totals
from shelfwright.operators.projection import create_literal_df
from shelfwright.schemas import PRICE_FEATURES, PRODUCT_COL, REVIEW_COL, record


def score_listings(listings: DataFrame, forest: PriceForest) -> DataFrame:
    """Score each review and return its id, model features and `optimized_price`."""
    return forest.score(listings).select(
        REVIEW_COL, *price_features(), "optimized_price"
    )


def error_by_department(listings: DataFrame, forest: PriceForest) -> DataFrame:
    """Compute prediction error metrics per department, over reviews with a non-null price."""
    predictions = forest.predict(
        listings.filter(isnotnull("discounted_price")), "prediction"
    )
    error = col("prediction") - col("discounted_price")
    return predictions.groupBy(department().alias("department")).agg(
        count("*").alias("n_reviews"),
        avg("discounted_price").alias("avg_price"),
        avg("prediction").alias("avg_prediction"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
    )


def sweep_discounts(
    listings: DataFrame,
    forest: PriceForest,
    discounts: Sequence[int] = range(0, 100, 10),
) -> DataFrame:
    """Predict the price of each product at each of the given discounts."""
    products = deduplicate_products(listings, *forest.features)
    trials = products.withColumn("trial_discount", explode(lit(list(discounts))))
    scored = forest.score(
        trials.withColumn("discount_percentage", col("trial_discount"))
    )
    return scored.select(PRODUCT_COL, "trial_discount", "optimized_price")


def absence_impact(listings: DataFrame, forest: PriceForest) -> DataFrame:
    """Measure how much predictions shift when each feature is missing and imputed as 0."""
    baseline = forest.predict(listings.select(*forest.features), "whole")
    non_null_features = matching_condition_names(
        {name: isnotnull(name) for name in forest.features}
    )
    ablated = baseline.withColumn("feature", explode(non_null_features)).withColumns(
        {name: when(col("feature") != name, col(name)) for name in forest.features}
    )
    shift = col("partial") - col("whole")
    return (
        forest.predict(ablated, "partial")
        .groupBy("feature")
        .agg(
            count("*").alias("n_reviews"),
            avg(shift).alias("avg_shift"),
            avg(F.abs(shift)).alias("avg_absolute_shift"),
        )
    )


def feature_drift(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare the two datasets per feature by null counts and exact Kolmogorov-Smirnov distance."""

    def unpivot_features(listings: DataFrame, side: str) -> DataFrame:
        features = listings.select(
            *(col(name).cast("double") for name in PRICE_FEATURES)
        )
        return features.withColumn("side", lit(side)).unpivot(
            "side", None, "feature", "given"
        )

    count_exprs = []
    for side in ("stored", "message"):
        on_side = col("side") == side
        count_exprs.append(count_if(on_side).alias(side))
        count_exprs.append(
            count_if(on_side & isnull("given")).alias(f"n_{side}_absent")
        )
    combined = unpivot_features(stored, "stored").union(
        unpivot_features(incoming, "message")
    )
    value_counts = combined.groupBy(
        "feature", coalesce("given", lit(0.0)).alias("value")
    ).agg(*count_exprs)

    def empirical_cdf(side: str) -> Column:
        return try_divide(f"{side}_so_far", f"{side}_in_all")

    cumulative = running_totals(
        value_counts, ["value"], ["stored", "message"], group=["feature"]
    )
    # Add a placeholder row per feature so it is reported even when both datasets are empty.
    placeholders = create_literal_df(
        stored.sparkSession, zip(PRICE_FEATURES), record(feature=StringType())
    )
    return (
        cumulative.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            *(
                F.sum(zeroifnull(name)).alias(name)
                for name in ("n_stored_absent", "n_message_absent")
            ),
            F.max(F.abs(empirical_cdf("stored") - empirical_cdf("message"))).alias(
                "max_cdf_gap"
            ),
        )
    )
