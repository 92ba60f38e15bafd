"""Training and tuning the price model with MLlib."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from statistics import fmean
from typing import NamedTuple

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    shiftleft,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType

from shelfwright.operators.forest import PriceForest
from shelfwright.operators.projection import create_literal_df
from shelfwright.schemas import PRICE_FEATURES, REVIEW_COL, record
from shelfwright.scratch import new_scratch_path, scratch_scope
from shelfwright.sources.models import ModelStore

log = logging.getLogger(__name__)

TRIAL_SCHEMA = record(
    max_depth=IntegerType(),
    fold=IntegerType(),
    n_train=LongType(),
    n_test=LongType(),
    baseline_mae=DoubleType(),
    mae=DoubleType(),
    is_best=BooleanType(),
)

_FLOAT32_MAX = float(np.finfo(np.float32).max)


@dataclass(frozen=True)
class ForestSettings:
    """Label column, feature columns and hyperparameters for the random forest."""

    label: str = "discounted_price"
    seed: int = 0
    features: Sequence[str] = PRICE_FEATURES
    n_trees: int = 12
    max_depth: int = 8
    max_bins: int = 128


class TrainingReport(NamedTuple):
    """The saved model's predictions for all labelled reviews, and its MAE on the test set."""

    predictions: DataFrame
    test_mae: float | None


def fit_forest(
    listings: DataFrame, settings: ForestSettings = ForestSettings()
) -> PriceForest | None:
    """Fit a random forest on listings with a finite label, or return None if there are none."""
    features = (
        _clamp_to_finite(coalesce(col(name).cast("double"), lit(0.0)))
        for name in settings.features
    )
    label = col(settings.label).cast("double")
    train_df = listings.filter(F.abs(label) <= _FLOAT32_MAX).select(
        array_to_vector(array(*features)).alias("features"), label.alias("label")
    )
    if train_df.isEmpty():
        return None
    regressor = RandomForestRegressor(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy="all",
        seed=settings.seed,
    )
    return from_mllib(listings.sparkSession, regressor.fit(train_df), settings.features)


def train_and_evaluate(
    listings: DataFrame,
    model_store: ModelStore,
    settings: ForestSettings = ForestSettings(),
) -> TrainingReport:
    """Fit, save and evaluate a forest, holding out the reviews whose id is divisible by 5."""
    labelled = listings.filter(isnotnull(settings.label))
    labelled = labelled.withColumn("is_test", col(REVIEW_COL) % 5 == 0)
    forest = fit_forest(labelled.filter(~col("is_test")), settings)
    if forest is None:
        scored = labelled.withColumn("optimized_price", lit(None).cast("float")).limit(
            0
        )
    else:
        model_store.save(forest)
        scored = model_store.load().score(labelled)
    mae_expr = _mean_absolute_error(col("optimized_price"), settings.label)
    test_mae = scored.filter("is_test").agg(mae_expr).first()[0]
    log.info("mean absolute error on test reviews: %s", test_mae)
    predictions = scored.select(
        REVIEW_COL, "is_test", settings.label, "optimized_price"
    )
    return TrainingReport(predictions, test_mae)


def tune_depth(
    listings: DataFrame,
    model_store: ModelStore,
    depths: Sequence[int] = (2, 5, 10),
    n_folds: int = 3,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Cross-validate each depth, then refit the best on all labelled reviews and save the model.

    Trees grow level by level, so a shallow forest is a truncated deep one. Each fold therefore
    fits only the maximum depth and evaluates the other depths by truncating its trees.
    """
    labelled = listings.filter(isnotnull(settings.label))
    max_depth_settings = replace(settings, max_depth=max(depths))

    def run_fold(fold: int) -> list[_Trial]:
        in_fold = pmod(REVIEW_COL, n_folds) == fold
        with scratch_scope():
            return _evaluate_fold(
                labelled.filter(~in_fold),
                labelled.filter(in_fold),
                fold,
                depths,
                max_depth_settings,
            )

    wrap_thread_target = inheritable_thread_target(listings.sparkSession)
    with ThreadPoolExecutor(n_folds) as pool:
        futures = [
            pool.submit(wrap_thread_target(run_fold), fold) for fold in range(n_folds)
        ]
    trials = [trial for future in futures for trial in future.result()]
    best_depth = None
    if trials:
        best_depth = min(
            sorted(depths),
            key=lambda d: fmean(t.mae for t in trials if t.max_depth == d),
        )
        model_store.save(fit_forest(labelled, replace(settings, max_depth=best_depth)))
        log.info("saved a forest of depth %d", best_depth)
    rows = [(*trial, trial.max_depth == best_depth) for trial in trials]
    return create_literal_df(listings.sparkSession, rows, TRIAL_SCHEMA)


def from_mllib(
    spark: SparkSession, model: RandomForestRegressionModel, features: Sequence[str]
) -> PriceForest:
    """Convert an MLlib forest to a `PriceForest` by saving it and reading back its node table."""
    model_path = new_scratch_path(spark, "forest")
    model.save(model_path)
    nodes = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")

    def global_node_id(local_id_col: str) -> Column:
        return shiftleft(col("treeID").cast("long"), 32) + col(local_id_col)

    node_table = nodes.select(
        global_node_id("id").alias("node_id"),
        col("treeID").alias("tree_no"),
        (col("id") == 0).alias("is_root"),
        (col("leftChild") < 0).alias("is_leaf"),
        col("split.featureIndex").alias("feature_no"),
        zeroifnull(get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        global_node_id("leftChild").alias("left_node"),
        global_node_id("rightChild").alias("right_node"),
        col("prediction").alias("node_price"),
        lit(list(features)).alias("feature_order"),
    )
    return PriceForest(node_table)


class _Trial(NamedTuple):
    max_depth: int
    fold: int
    n_train: int
    n_test: int
    baseline_mae: float
    mae: float


def _evaluate_fold(
    train_df: DataFrame,
    test_df: DataFrame,
    fold: int,
    depths: Sequence[int],
    settings: ForestSettings,
) -> list[_Trial]:
    forest = None if test_df.isEmpty() else fit_forest(train_df, settings)
    if forest is None:
        return []
    n_train, label_mean = train_df.agg(count("*"), avg(settings.label)).first()
    for depth in depths:
        test_df = forest.predict(test_df, f"_depth_{depth}", depth)
    prediction_cols = lit(label_mean), *(col(f"_depth_{depth}") for depth in depths)
    mae_exprs = (
        _mean_absolute_error(prediction, settings.label)
        for prediction in prediction_cols
    )
    n_test, baseline_mae, *maes = test_df.agg(count("*"), *mae_exprs).first()
    return [
        _Trial(depth, fold, n_train, n_test, baseline_mae, mae)
        for depth, mae in zip(depths, maes)
    ]


def _clamp_to_finite(value: Column) -> Column:
    """Clamp to the float32 range, since MLlib accepts only finite inputs.

    Clamped values stay on the same side of every split threshold.
    """
    return greatest(least(value, lit(_FLOAT32_MAX)), lit(-_FLOAT32_MAX))


def _mean_absolute_error(prediction: Column, label_col: str) -> Column:
    return avg(F.abs(prediction.cast("double") - col(label_col)))
