"""Invariant and held-out accuracy tests for the price forest, other models and approximate queries."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, lit, lower

from shelfwright.operators.dedup import deduplicate_products
from shelfwright.operators.factorization import MatrixSide
from shelfwright.operators.forest import PriceForest
from shelfwright.operators.word_votes import fit_votes, predict_labels
from shelfwright.plans.catalogue import predict_departments
from shelfwright.plans.messaging import listing_history
from shelfwright.plans.recommendations import predict_ratings, recommend_products
from shelfwright.plans.similarity import build_product_vectors
from shelfwright.plans.training import (
    ForestSettings,
    fit_forest,
    from_mllib,
    tune_depth,
)
from shelfwright.queries import get_queries_by_name, catalogue, dashboards, pricing
from shelfwright.queries.workspace import Workspace
from shelfwright.schemas import (
    FOREST_SCHEMA,
    LISTING_SCHEMA,
    PRICE_FEATURES,
    PRODUCT_COL,
    REVIEW_COL,
    USER_COL,
)
from shelfwright.sources.models import ModelStore
from shelfwright.sources.tables import Table
from shelfwright.streaming.job import StreamJob
from tests.samples import make_forest_nodes, frame, make_listing, table
from tests.support import collect_sorted_rows, get_reference_sql

WITHOUT_SQL = [
    name
    for name, query in get_queries_by_name().items()
    if not get_reference_sql(query)
]


@pytest.fixture
def space(spark, sample_tables):
    return Workspace(spark, sample_tables)


def assert_beats_mean_baseline(labels: list[float], scored_rows: list) -> None:
    assert all(min(labels) <= row.optimized_price <= max(labels) for row in scored_rows)
    labelled_rows = [row for row in scored_rows if row.discounted_price is not None]
    mean = fmean(labels)
    mae = fmean(
        abs(row.optimized_price - row.discounted_price) for row in labelled_rows
    )
    assert mae <= fmean(abs(mean - row.discounted_price) for row in labelled_rows) / 2


@pytest.mark.parametrize("nodes_per_group", [100, 3])
def test_feature_equal_to_threshold_takes_left_branch(
    spark, tmp_path, monkeypatch, nodes_per_group
):
    monkeypatch.setattr("shelfwright.operators.forest.NODES_PER_GROUP", nodes_per_group)
    shallow_tree_nodes = [node for node in make_forest_nodes() if node["tree_no"] < 3]
    forest = PriceForest(frame(spark, shallow_tree_nodes, FOREST_SCHEMA))
    listings = [
        make_listing(0, rating=4.0),
        make_listing(1, rating=4.5, rating_count=2**24),
        make_listing(2, rating=math.inf, rating_count=2**24 + 1),
        make_listing(3, rating=None, discount_percentage=None),
        make_listing(4, rating=None, discount_percentage=None),
    ]
    listings_df = frame(spark, listings, LISTING_SCHEMA)
    prices = [
        price
        for _, price in collect_sorted_rows(
            forest.predict(listings_df, "price"), REVIEW_COL, "price"
        )
    ]
    assert prices == pytest.approx([62 / 3, 72 / 3, 82 / 3, 61 / 3, 61 / 3])
    assert forest.predict(
        listings_df, "price", max_depth=0
    ).first().price == pytest.approx(48 / 3)

    listings_df.write.parquet(str(tmp_path / "rows"))
    stream_df = spark.readStream.schema(listings_df.schema).parquet(
        str(tmp_path / "rows")
    )
    stream_df = forest.predict(stream_df, "price")
    sink = Table(spark, str(tmp_path / "priced"))
    StreamJob(stream_df, str(tmp_path / "checkpoint"), sink.append).drain()
    assert collect_sorted_rows(sink.read(), REVIEW_COL, "price") == list(
        enumerate(prices)
    )


def test_loading_from_empty_model_store_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no price model"):
        ModelStore(spark, str(tmp_path)).load()


def test_saved_forest_matches_mllib_predictions(spark, space, tmp_path):
    features = PRICE_FEATURES[::-1]
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_df = assembler.transform(space.listings.fillna(0))
    model = RandomForestRegressor(labelCol="discounted_price", numTrees=3).fit(train_df)
    ModelStore(spark, str(tmp_path)).save(from_mllib(spark, model, features))
    reloaded = ModelStore(spark, str(tmp_path)).load()
    assert reloaded.features == features
    prediction_pairs = collect_sorted_rows(
        reloaded.predict(model.transform(train_df), "again"), "prediction", "again"
    )
    np.testing.assert_allclose(*zip(*prediction_pairs))


def test_training_handles_custom_label_and_infinite_values(spark):
    listings = [
        make_listing(n, actual_price=[1.0, math.inf][n % 2], rating=n % 2)
        for n in range(40)
    ]
    train_df = frame(
        spark, [*listings, make_listing(40, rating=math.inf)], LISTING_SCHEMA
    )
    forest = fit_forest(
        train_df, ForestSettings("rating", seed=7, features=["actual_price"])
    )
    assert forest.score(train_df).where("optimized_price = rating").count() == 40


def test_trained_forest_beats_mean_baseline_on_test_set(spark, space, sample_tables):
    scored_df = pricing.price_model_train(spark, sample_tables)
    labelled_df = space.listings.select(REVIEW_COL, "discounted_price").dropna()
    assert collect_sorted_rows(scored_df, *labelled_df.columns) == collect_sorted_rows(
        labelled_df
    )
    rows = scored_df.collect()
    assert all(row.is_test == (row[REVIEW_COL] % 5 == 0) for row in rows)
    labels = [row.discounted_price for row in rows if not row.is_test]
    assert_beats_mean_baseline(labels, [row for row in rows if row.is_test])


def test_tuning_saves_model_with_lowest_mae_depth(spark, space, tmp_path):
    model_store = ModelStore(spark, str(tmp_path))
    trials = tune_depth(space.listings, model_store).toPandas()
    labels = space.listings.select(REVIEW_COL, "discounted_price").dropna().toPandas()
    grid = [(depth, fold) for depth in (2, 5, 10) for fold in range(3)]
    assert sorted(zip(trials.max_depth, trials.fold)) == grid
    for trial in trials.itertuples():
        prices = labels.discounted_price.astype(float)
        test_mask = labels[REVIEW_COL] % 3 == trial.fold
        assert (trial.n_train, trial.n_test) == ((~test_mask).sum(), test_mask.sum())
        baseline_mae = (prices[test_mask] - prices[~test_mask].mean()).abs().mean()
        assert trial.baseline_mae == pytest.approx(baseline_mae)
    mae_by_depth = trials.groupby("max_depth").mae.mean()
    assert list(trials.is_best) == list(trials.max_depth == mae_by_depth.idxmin())
    assert mae_by_depth.min() <= trials.baseline_mae.mean() / 2
    assert model_store.load().features == PRICE_FEATURES

    nodes = {node.node_id: node for node in model_store.load().nodes.collect()}
    level, depth = [node for node in nodes.values() if node.is_root], 0
    while internal_nodes := [node for node in level if not node.is_leaf]:
        level = [
            nodes[child]
            for node in internal_nodes
            for child in (node.left_node, node.right_node)
        ]
        depth += 1
    assert depth == mae_by_depth.idxmin()


def test_retrained_forest_scores_latest_message_per_review(spark, space, sample_tables):
    scored_df = pricing.retrain_and_stream(spark, sample_tables)
    history = collect_sorted_rows(
        listing_history(space.messages), REVIEW_COL, "msg_offset", "discounted_price"
    )
    latest_by_review = {row[0]: row for row in history}
    assert collect_sorted_rows(
        scored_df, REVIEW_COL, "last_offset", "discounted_price"
    ) == list(latest_by_review.values())
    labels = [
        price
        for (price,) in space.listings.select("discounted_price").dropna().collect()
    ]
    assert_beats_mean_baseline(labels, scored_df.collect())


def test_model_swap_preserves_rows_and_records_model_version(
    spark, space, sample_tables
):
    scored_rows = pricing.stream_model_swap(spark, sample_tables).collect()
    history = space.models.load().score(listing_history(space.messages))
    history = collect_sorted_rows(history, REVIEW_COL, "msg_offset", "optimized_price")
    old_predictions = {row[0]: row for row in history}
    assert sorted(row[:2] for row in scored_rows) == [
        row[:2] for row in old_predictions.values()
    ]
    old_rows, new_rows = (
        [row for row in scored_rows if row.model_version == version]
        for version in (0, 1)
    )
    assert len(old_rows) + len(new_rows) == len(scored_rows)
    assert max(row.last_offset for row in old_rows) < min(
        row.last_offset for row in new_rows
    )
    assert all(
        row.optimized_price == old_predictions[row[REVIEW_COL]][2] for row in old_rows
    )
    assert all(
        row.optimized_price != old_predictions[row[REVIEW_COL]][2] for row in new_rows
    )


def test_department_classifier_beats_baseline_and_is_saved(spark, space, tmp_path):
    predictions_df, accuracy = predict_departments(
        space.listings, Table(spark, str(tmp_path))
    )
    rows = predictions_df.collect()
    assert sorted(row[:1] for row in rows) == collect_sorted_rows(
        space.listings.select(PRODUCT_COL).distinct()
    )
    for row in rows:
        expected_split = "test" if row[PRODUCT_COL] % 5 == 0 else "train"
        assert row.role == (expected_split if row.department else "unlabelled")
    train_labels = {row.department for row in rows if row.role == "train"}
    assert {row.predicted_department for row in rows} <= train_labels
    test_rows = [row for row in rows if row.role == "test"]
    assert accuracy == pytest.approx(
        fmean(r.department == r.predicted_department for r in test_rows)
    )
    assert accuracy >= 0.2 + max(
        Counter(row.department for row in test_rows).values()
    ) / len(test_rows)

    texts_df = deduplicate_products(
        space.listings, lower("about_product").alias("text")
    )
    reloaded_predictions_df = predict_labels(
        texts_df, PRODUCT_COL, "text", Table(spark, str(tmp_path)).read()
    )
    assert collect_sorted_rows(reloaded_predictions_df) == collect_sorted_rows(
        predictions_df, PRODUCT_COL, "predicted_department"
    )


def test_out_of_vocabulary_text_falls_back_to_majority_label(spark, as_if_large):
    train_rows = [
        ("the cable", "Wires"),
        ("the plug", "Wires"),
        ("the pan", "Pots"),
        (None, "Wires"),
    ]
    train_df = table(spark, train_rows, "text string, label string")
    texts_df = table(
        spark, list(enumerate(["THE PAN", "unknown", "", None])), "id int, text string"
    )
    predictions_df = predict_labels(
        texts_df, "id", "text", fit_votes(train_df, "text", "label")
    )
    assert collect_sorted_rows(predictions_df) == list(
        enumerate(["Pots", "Wires", "Wires", "Wires"])
    )
    untrained_predictions_df = predict_labels(
        texts_df, "id", "text", fit_votes(train_df.limit(0), "text", "label")
    )
    assert collect_sorted_rows(untrained_predictions_df) == list(enumerate([None] * 4))


def test_products_are_assigned_to_nearest_centroid(spark, space, sample_tables):
    ids, vectors = map(
        np.array, zip(*collect_sorted_rows(build_product_vectors(space.listings)))
    )
    assignments = collect_sorted_rows(
        catalogue.description_clusters(spark, sample_tables)
    )
    products, clusters, distances = map(np.array, zip(*assignments))
    assert list(products) == list(ids) and set(clusters) == set(range(8))
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(8)]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(ids)), clusters], atol=1e-12
    )
    assert (distances <= centroid_distances.min(axis=1) + 1e-12).mean() >= 0.95


def test_recommendations_recall_held_out_reviews(spark):
    rng = random.Random(0)
    heavy_user, bestseller = 2**40, 2**41
    held_out, reviewed = set(), {(heavy_user, product) for product in range(97)}
    for user in range(200):
        held_out_product, *train_products = rng.sample(range(user % 10, 100, 10), 8)
        held_out.add((user, held_out_product))
        reviewed |= {(user, product) for product in (*train_products, bestseller)}
    listings = [
        make_listing(n, p, user_id_indexed=u)
        for n, (u, p) in enumerate(sorted(reviewed))
    ]
    result_df = recommend_products(frame(spark, listings, LISTING_SCHEMA), k=3, rank=12)
    recommended = set(collect_sorted_rows(result_df, USER_COL, PRODUCT_COL))
    assert Counter(user for user, _ in recommended) == dict.fromkeys(
        [heavy_user, *range(200)], 3
    )
    assert not recommended & reviewed
    assert len(recommended & held_out) >= 0.9 * len(held_out)


@pytest.mark.parametrize("entries_per_task", [1000, 5])
def test_splitting_id_across_tasks_preserves_factors(
    spark, as_if_large, with_settings, monkeypatch, entries_per_task
):
    monkeypatch.setattr(
        "shelfwright.operators.factorization.ENTRIES_PER_TASK", entries_per_task
    )
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    vectors = np.random.default_rng(0).normal(size=(60, 3))
    sizes = [60, 1, 9, 2, 2]
    entries = [
        (row_id, col_id) for row_id, size in enumerate(sizes) for col_id in range(size)
    ]
    side = MatrixSide(table(spark, entries, "a long, b long"), "a", "b")
    fixed_factors_df = table(
        spark, list(enumerate(vectors.tolist())), "id long, vector array<double>"
    )
    result_df = side.solve(
        fixed_factors_df, col("vector"), lit(2.0), lit(3.0), np.eye(3)
    )
    design_matrices = [vectors[:size] for size in sizes]
    expected = [
        np.linalg.solve(np.eye(3) + 2 * x.T @ x, 3 * x.sum(axis=0))
        for x in design_matrices
    ]
    np.testing.assert_allclose(
        [vector for _, vector in collect_sorted_rows(result_df)], expected
    )


def test_bestseller_ranks_first_when_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("shelfwright.operators.factorization.ENTRIES_PER_TASK", 20)
    rng = random.Random(0)
    reviewed = [
        (user, product)
        for user in range(300)
        for product in rng.sample(range(1, 90), 3)
    ]
    reviewed += [(user, 0) for user in range(60, 300)]
    result_df = recommend_products(
        table(spark, reviewed, f"{USER_COL} long, {PRODUCT_COL} long"), k=1
    )
    assert collect_sorted_rows(result_df, USER_COL, PRODUCT_COL)[:60] == [
        (user, 0) for user in range(60)
    ]


def test_recommendations_match_or_beat_popularity_baseline(spark, space):
    pairs = collect_sorted_rows(space.listings.select(USER_COL, PRODUCT_COL).distinct())
    random.Random(0).shuffle(pairs)
    n_reviews = Counter(user for user, _ in pairs)
    held_out = {pair for pair in dict(pairs).items() if n_reviews[pair[0]] > 1}
    train_pairs = set(pairs) - held_out
    popular_products = [
        product
        for product, _ in Counter(p for _, p in sorted(train_pairs)).most_common(50)
    ]
    baseline_pairs = {
        pair
        for user in n_reviews
        for pair in [
            (user, p) for p in popular_products if (user, p) not in train_pairs
        ][:10]
    }
    result_df = recommend_products(
        table(spark, sorted(train_pairs), f"{USER_COL} long, {PRODUCT_COL} long")
    )
    assert (
        len(held_out & set(collect_sorted_rows(result_df, USER_COL, PRODUCT_COL)))
        >= len(held_out & baseline_pairs)
        > 0
    )


def test_predicted_ratings_beat_product_mean_baseline(spark, space, tmp_path):
    predictions_df, rmse, baseline_rmse = predict_ratings(
        space.ratings, Table(spark, str(tmp_path))
    )
    assert collect_sorted_rows(
        predictions_df, *space.ratings.columns
    ) == collect_sorted_rows(space.ratings)
    pdf = predictions_df.toPandas()
    train, test = (pdf[pdf.role == role] for role in ("train", "test"))
    assert list(pdf.role == "unlabelled") == list(~pdf.stars.between(1, 5))
    assert (test.rating_id % 5 == 0).all() and (train.rating_id % 5 != 0).all()
    assert pdf.predicted_stars.between(1, 5).all()
    assert (
        pdf.groupby([USER_COL, PRODUCT_COL], dropna=False)
        .predicted_stars.nunique()
        .max()
        == 1
    )
    product_means = (
        test[PRODUCT_COL]
        .map(train.groupby(PRODUCT_COL).stars.mean())
        .fillna(train.stars.mean())
    )
    expected_rmses = [
        ((predicted - test.stars) ** 2).mean() ** 0.5
        for predicted in (test.predicted_stars, product_means)
    ]
    assert [rmse, baseline_rmse] == pytest.approx(
        expected_rmses
    ) and rmse <= 0.9 * baseline_rmse


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_percentile_rank_error_is_within_one_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    prices = defaultdict(list)
    for row in Workspace(spark, tables_dir).index_documents.collect():
        for measure in ("discounted_price", "optimized_price"):
            if row[measure] is not None:
                prices[(row.category_list or [""])[0] or "", measure].append(
                    row[measure]
                )
    percentile_rows = collect_sorted_rows(
        dashboards.price_percentiles(spark, tables_dir)
    )
    expected_keys = [
        (*group, pct) for group in sorted(prices) for pct in (5, 25, 50, 75, 95)
    ]
    assert [row[:3] for row in percentile_rows] == expected_keys
    for department, measure, percentile, n_values, price in percentile_rows:
        values = np.array(prices[department, measure])
        assert n_values == len(values) and price in values
        assert 100 * (values <= price).mean() >= percentile - 1
        assert 100 * (values < price).mean() <= percentile + 1


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_queries_handle_edge_case_and_empty_tables(
    spark, awkward_tables, empty_tables, name
):
    edge_case_result_df, empty_result_df = (
        get_queries_by_name()[name](spark, tables_dir)
        for tables_dir in (awkward_tables, empty_tables)
    )
    assert edge_case_result_df.dtypes == empty_result_df.dtypes
    assert edge_case_result_df.collect()
    assert len(empty_result_df.collect()) == (name == "approx_distinct_ids")
