"""Test vectors, neighbours, near-duplicates and components against MLlib and brute force."""

import random
from collections import Counter, defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.feature import IDF

from shelfwright.operators import neighbours
from shelfwright.operators.components import connected_components, label_groups
from shelfwright.operators.hashed_vectors import BucketIdf, term_counts
from shelfwright.operators.neighbours import (
    approximate_neighbours,
    exact_neighbours,
    find_neighbours_by_norm,
)
from shelfwright.operators.word_search import WordSearch
from shelfwright.plans.similarity import build_product_vectors, build_token_vocabulary
from shelfwright.queries import catalogue, similarity
from shelfwright.queries.workspace import Workspace
from shelfwright.schemas import LISTING_SCHEMA
from tests.samples import frame, make_listing, table, write_tables
from tests.support import (
    assert_same_table,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)


def create_vector_df(spark, vectors: np.ndarray, first_id: int = 0):
    rows = list(enumerate(vectors.tolist(), first_id))
    return table(spark, rows, "id long, vector array<double>")


def generate_unit_vectors(count: int, dimensions: int) -> np.ndarray:
    vectors = np.random.default_rng(0).normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(matches: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Validate the (probe, member, similarity) matches and return their recall@k."""
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    k = min(k, len(vectors) - 1)
    thresholds = np.sort(scores, axis=1)[:, -k] - 1e-9
    probes, members, similarities = map(np.array, zip(*matches))
    assert len(set(zip(probes, members))) == len(matches)
    assert np.bincount(probes).max() <= k
    np.testing.assert_allclose(similarities, scores[probes, members], atol=1e-12)
    return (similarities >= thresholds[probes]).sum() / (k * len(vectors))


def test_tokens_hash_to_expected_buckets(spark):
    listings = frame(
        spark, [make_listing(1, text="usb cable  fast charger")], LISTING_SCHEMA
    )
    buckets = dict(
        collect_sorted_rows(build_token_vocabulary(listings), "token", "bucket")
    )
    assert buckets == {"usb": 13, "cable": 17, "fast": 3, "charger": 14, "": 12}


def test_idf_weights_match_mllib_after_round_trip(spark, awkward_tables):
    counts_df = term_counts(Workspace(spark, awkward_tables).listings, 64)
    weights_df = BucketIdf.fit(counts_df, 64).as_table(spark).repartition(3)
    expected = IDF(inputCol="counts", outputCol="weighted").fit(counts_df).idf
    np.testing.assert_allclose(
        BucketIdf.from_table(weights_df).weights, expected.toArray()
    )


def test_similar_products_accepts_custom_anchor_and_k(spark, awkward_tables):
    result_df = similarity.similar_products(spark, awkward_tables, anchor_id=7, k=2)
    assert result_df.count() == 2
    assert tuple(result_df.first()) == pytest.approx((1, 7, 8, 1.0))
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "review_content" not in get_physical_plan(result_df)
    assert (
        similarity.similar_products(spark, awkward_tables, anchor_id=404).collect()
        == []
    )


def test_exact_neighbours_across_tiles_break_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr("shelfwright.operators.neighbours.TILE_SIZES", (15, 40))
    monkeypatch.setattr("shelfwright.operators.neighbours.SCORES_PER_STEP", 100)
    vectors = np.random.default_rng(0).integers(0, 3, size=(150, 3)) / 4
    scores = vectors @ vectors.T
    expected = [
        (probe, position, member)
        for probe in range(40)
        for position, member in enumerate(
            sorted(set(range(150)) - {probe}, key=lambda m: (-scores[probe, m], m))[:7],
            1,
        )
    ]
    result_df = exact_neighbours(
        create_vector_df(spark, vectors[:40]), create_vector_df(spark, vectors), 7
    )
    assert collect_sorted_rows(result_df, "probe", "position", "member") == expected


def test_multilevel_index_has_high_recall(spark, monkeypatch):
    monkeypatch.setattr("shelfwright.operators.neighbours.CELL_SIZE", 20)
    monkeypatch.setattr("shelfwright.operators.neighbours.FAN_OUT", 5)
    unique_vectors = generate_unit_vectors(3000, 8)
    vectors = np.concatenate(
        [unique_vectors, np.repeat(unique_vectors[:1], 1500, axis=0)]
    )
    df = create_vector_df(spark, vectors)
    matches = collect_sorted_rows(
        approximate_neighbours(df, df, 10), "probe", "member", "similarity"
    )
    assert len(matches) == 10 * len(vectors)
    assert compute_recall(matches, vectors, 10) > 0.9


@pytest.mark.parametrize("first_id", [0, 10, 20])
def test_small_index_matches_exact_search_including_cell_leaders(spark, first_id):
    df = create_vector_df(spark, generate_unit_vectors(10, 4), first_id)
    approx_df, exact_df = (
        search(df, df, 3) for search in (approximate_neighbours, exact_neighbours)
    )
    assert collect_sorted_rows(approx_df.drop("similarity")) == collect_sorted_rows(
        exact_df.drop("similarity")
    )


def test_norm_search_finds_high_norm_members_in_any_direction(spark, monkeypatch):
    monkeypatch.setattr("shelfwright.operators.neighbours.CELL_SIZE", 20)
    probes, members = np.split(generate_unit_vectors(2200, 16), [200])
    members = members * np.random.default_rng(1).lognormal(
        sigma=0.7, size=(len(members), 1)
    )
    top_k = np.argsort(-probes @ members.T, axis=1)[:, :5]
    input_dfs = create_vector_df(spark, probes, first_id=-200), create_vector_df(
        spark, members
    )
    matches = collect_sorted_rows(
        find_neighbours_by_norm(*input_dfs, 5), "probe", "member"
    )
    assert sum(member in top_k[probe] for probe, member in matches) > 0.95 * top_k.size


def test_norm_search_uses_index_for_many_probes(spark, monkeypatch):
    monkeypatch.setattr("shelfwright.operators.neighbours.CELL_SIZE", 20)
    probes, members = np.split(generate_unit_vectors(1000, 8), [500])
    members[:130] *= 1.5
    members[:130, 0], probes[:400, 0] = -abs(members[:130, 0]), 3
    top_k = np.argsort(-probes @ members.T, axis=1)[:, :5]
    input_dfs = create_vector_df(spark, probes, first_id=-500), create_vector_df(
        spark, members
    )
    with mock.patch.object(neighbours, "_route", wraps=neighbours._route) as route_spy:
        matches = collect_sorted_rows(
            find_neighbours_by_norm(*input_dfs, 5), "probe", "member"
        )
    assert route_spy.called and len(set(matches)) == len(matches) == top_k.size
    assert sum(member in top_k[probe] for probe, member in matches) > 0.95 * top_k.size


def test_low_norm_members_are_pruned_regardless_of_feature_scale(spark, monkeypatch):
    monkeypatch.setattr("shelfwright.operators.neighbours.CELL_SIZE", 20)
    probes, members = np.split(generate_unit_vectors(1500, 4), [500])
    members = members * np.random.default_rng(1).lognormal(
        sigma=1.5, size=(len(members), 1)
    )
    probes = probes * [1, 1, 1, 1000]
    members = members / [1, 1, 1, 1000]
    ranked_ids = np.argsort(-probes @ members.T, axis=1).tolist()
    excluded_df = table(
        spark, [(-1, m) for m in ranked_ids[-1][:200]], "probe long, member long"
    )
    del ranked_ids[-1][:200]
    input_dfs = create_vector_df(spark, probes, first_id=-500), create_vector_df(
        spark, members
    )
    with mock.patch.object(
        neighbours, "_search", wraps=neighbours._search
    ) as search_spy:
        matches = collect_sorted_rows(
            find_neighbours_by_norm(*input_dfs, 3, excluded_df),
            "probe",
            "position",
            "member",
        )
    assert sum(call.args[0].count() for call in search_spy.call_args_list) < 1.5 * len(
        probes
    )
    assert matches == [
        (p, n + 1, ranked_ids[p][n]) for p in range(-500, 0) for n in range(3)
    ]
    assert find_neighbours_by_norm(input_dfs[0], input_dfs[1].limit(0), 3).isEmpty()


def test_excluded_members_do_not_count_towards_top_k(spark):
    vectors = generate_unit_vectors(30, 4)
    ranked_ids = np.argsort(-vectors @ vectors[0]).tolist()
    excluded_df = table(
        spark, [(-1, m) for m in (*ranked_ids[:20], 404)], "probe long, member long"
    )
    probe_df = create_vector_df(spark, vectors[:1], first_id=-1)
    members_df = create_vector_df(spark, vectors)
    result_df = approximate_neighbours(probe_df, members_df, 3, excluded_df)
    assert collect_sorted_rows(result_df, "position", "member") == list(
        enumerate(ranked_ids[20:23], 1)
    )

    duplicates_df = create_vector_df(spark, np.repeat(vectors[:1], 30, axis=0))
    excluded_df = table(
        spark, [(-1, member) for member in range(4)], "probe long, member long"
    )
    result_df = approximate_neighbours(probe_df, duplicates_df, 3, excluded_df)
    assert collect_sorted_rows(result_df, "member") == [(4,), (5,), (6,)]


def test_exact_search_prunes_most_cells_for_many_probes(spark, monkeypatch):
    monkeypatch.setattr("shelfwright.operators.neighbours.CELL_SIZE", 20)
    candidate_cell_dfs = []
    original_fn = neighbours.cells_within_reach

    def capture_candidate_cells(*args):
        candidate_cell_dfs.append(original_fn(*args))
        return candidate_cell_dfs[0]

    monkeypatch.setattr(neighbours, "cells_within_reach", capture_candidate_cells)
    unique_vectors = generate_unit_vectors(2000, 4)
    vectors = np.concatenate(
        [unique_vectors, unique_vectors[:3].repeat(100, axis=0), np.zeros((2, 4))]
    )
    scores = (vectors @ vectors.T).round(9)
    np.fill_diagonal(scores, -np.inf)
    df = create_vector_df(spark, vectors)
    matches = collect_sorted_rows(
        exact_neighbours(df, df, 5), "probe", "position", "member"
    )
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :5]
    assert [member for _, _, member in matches] == top_k.ravel().tolist()
    assert candidate_cell_dfs[0].count() < len(vectors) * (len(unique_vectors) / 20) / 4


@pytest.mark.parametrize(
    "query", [similarity.phrase_search, similarity.cheaper_alternatives]
)
def test_frequent_token_does_not_cause_cartesian_product(spark, tmp_path, query):
    rng = random.Random(0)
    texts = [
        f"{'the ' * (n % 3)}k{rng.randrange(15)} w{rng.randrange(200)}"
        for n in range(1500)
    ]
    listings = [
        make_listing(n, n, t, discounted_price=rng.randrange(99))
        for n, t in enumerate(texts)
    ]
    requests = [
        {"request_id": n, "product_id_indexed": n % 1500, "phrase": phrase}
        for n, phrase in enumerate([*texts, *["the"] * 500])
    ]
    data_dir = write_tables(
        tmp_path, {"stored_listings": listings, "similarity_requests": requests}
    )
    original_fn = WordSearch._score
    with mock.patch.object(
        WordSearch, "_score", autospec=True, side_effect=original_fn
    ) as score_spy:
        assert_same_table(
            query(spark, data_dir).toArrow(),
            run_sql(get_reference_sql(query), data_dir),
        )
    n_scored = sum(call.args[1].count() for call in score_spy.call_args_list)
    assert n_scored < 0.1 * len(listings) * len(requests)


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables"])
def test_all_product_neighbours_has_high_recall_for_nonzero_vectors(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    vectors_df = build_product_vectors(Workspace(spark, data_dir).listings)
    products = [product for product in vectors_df.collect() if any(product.vector)]
    index_by_id = {product.id: n for n, product in enumerate(products)}
    matches = collect_sorted_rows(similarity.all_product_neighbours(spark, data_dir))
    reindexed = [
        (index_by_id[product], index_by_id[neighbour], score)
        for product, neighbour, score in matches
    ]
    assert (
        compute_recall(
            reindexed, np.array([product.vector for product in products]), 20
        )
        >= 0.8
    )


def generate_near_duplicate_descriptions() -> list[str]:
    """Generate small-vocabulary texts with many variants, exact copies and uniquely tagged copies."""
    rng = random.Random(0)
    common_tokens = [f"w{n}" for n in range(14)]
    variant_tokens = [f"f{n}" for n in range(40)]
    texts = [rng.choices(common_tokens, k=rng.randint(1, 7)) for _ in range(260)]
    texts += [
        [*rng.sample(variant_tokens, 38), rng.choice(common_tokens)] for _ in range(70)
    ]
    texts += [["copy", "of", "this", "w1"]] * 30
    texts += [[f"code{n}", *["long"] * 9, *["text"] * 9] for n in range(12)]
    texts += [[f"tag{n}", *["short"] * 4] for n in range(5)] + [["short"]]
    return [" ".join(tokens) for tokens in texts]


@pytest.mark.parametrize(
    "query", [catalogue.similar_product_pairs, catalogue.similar_product_groups]
)
def test_finds_all_near_duplicates_in_oversized_blocks(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr("shelfwright.operators.near_duplicates.BLOCK_SIZE", 6)
    monkeypatch.setattr("shelfwright.operators.joins.TILE_SIZE", 16)
    listings = [
        make_listing(n, n, text)
        for n, text in enumerate(generate_near_duplicate_descriptions())
    ]
    data_dir = write_tables(tmp_path, {"stored_listings": listings})
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(get_reference_sql(query), data_dir)
    )


def test_connected_components_handles_long_chains_and_hubs(
    spark, as_if_large, with_settings
):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(600)] + [(1000, n) for n in range(1000, 1200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    nodes = {-1, *(node for edge in edges for node in edge)}

    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    root_by_node = {}
    for start in sorted(nodes):
        frontier = {start}
        while frontier := frontier - root_by_node.keys():
            root_by_node |= dict.fromkeys(frontier, start)
            frontier = set().union(*(adjacency[node] for node in frontier))
    sizes = Counter(root_by_node.values())

    roots_df = connected_components(table(spark, edges, "a long, b long"))
    groups_df = label_groups(table(spark, list(zip(nodes)), "id long"), roots_df)
    assert collect_sorted_rows(groups_df) == sorted(
        (node, root, sizes[root]) for node, root in root_by_node.items()
    )
