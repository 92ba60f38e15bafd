"""Queries for scoring, evaluating and retraining the price model."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans import pricing, training
from shelfwright.plans.messaging import listing_history
from shelfwright.queries.replay import split_by_offset_range, replay
from shelfwright.queries.workspace import Workspace
from shelfwright.sources.models import ModelStore, get_or_pin_model
from shelfwright.streaming.consumer import open_latest_prices, build_price_consumer


def price_score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored review with the saved model and write the features and predictions."""
    workspace = Workspace(spark, data_dir)
    return workspace.store(
        "scored", pricing.score_listings(workspace.listings, workspace.models.load())
    )


def price_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the prediction error against the discounted price for each department."""
    workspace = Workspace(spark, data_dir)
    return pricing.error_by_department(workspace.listings, workspace.models.load())


def discount_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's price at discounts from 0% to 90%."""
    workspace = Workspace(spark, data_dir)
    return pricing.sweep_discounts(workspace.listings, workspace.models.load())


def missing_feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure, per feature, how much the predicted price shifts when a message omits it."""
    workspace = Workspace(spark, data_dir)
    return pricing.absence_impact(workspace.listings, workspace.models.load())


def price_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature distribution drift between the collection and the topic."""
    workspace = Workspace(spark, data_dir)
    return pricing.feature_drift(
        workspace.listings, listing_history(workspace.messages)
    )


def price_model_train(
    spark: SparkSession, data_dir: str, label: str = "discounted_price", seed: int = 0
) -> DataFrame:
    """Train and save a new forest, and return its predictions for the training and test sets."""
    workspace = Workspace(spark, data_dir)
    model_store = ModelStore(spark, workspace.path("models"))
    settings = training.ForestSettings(label, seed)
    return training.train_and_evaluate(
        workspace.listings, model_store, settings
    ).predictions


def price_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the tree depth by cross-validation and save a forest with the best depth."""
    workspace = Workspace(spark, data_dir)
    return training.tune_depth(
        workspace.listings, ModelStore(spark, workspace.path("models"))
    )


def retrain_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest on the collection and use it to score the latest message for each review."""
    workspace = Workspace(spark, data_dir)
    prices_table = open_latest_prices(spark, workspace.path("prices"))
    model_store = get_or_pin_model(
        spark, workspace.checkpoint, lambda: training.fit_forest(workspace.listings)
    )
    if model_store.exists():
        consumer = build_price_consumer(
            workspace.topic, model_store, prices_table, workspace.checkpoint
        )
        replay(workspace.messages, workspace.topic, consumer)
    return prices_table.read().drop("model_version")


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hot-swap the saved model (version 0) for a new one (version 1) midway through a stream."""
    workspace = Workspace(spark, data_dir)
    prices_table = open_latest_prices(spark, workspace.path("prices"))
    model_store = ModelStore(spark, workspace.path("models"))
    model_store.save(workspace.models.load())
    before_swap_df, after_swap_df = split_by_offset_range(workspace.messages, 2)
    with build_price_consumer(
        workspace.topic, model_store, prices_table, workspace.checkpoint
    ).running() as query:
        workspace.topic.deliver(before_swap_df)
        new_model = training.fit_forest(workspace.listings)
        query.processAllAvailable()
        if new_model is not None:
            model_store.save(new_model)
        workspace.topic.deliver(after_swap_df)
        query.processAllAvailable()
    return prices_table.read()
