import random
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.feature import StringIndexer

from shelfwright.operators.cleaning import stage_counts
from shelfwright.operators.encoding import (
    decode_ids,
    encode_ids,
    fit_dictionaries,
    build_new_entries,
)
from shelfwright.plans.ingest import load_export, merge_export, rejected_rows
from shelfwright.queries import audits, loading
from shelfwright.queries.audits_sql import DISTINCT_IDS_SQL
from shelfwright.queries.workspace import Workspace
from shelfwright.schemas import (
    DICTIONARY_SCHEMA,
    EXPORT_SCHEMA,
    PRODUCT_COL,
    RAW_ID_COLUMNS,
    REVIEW_COL,
)
from shelfwright.sources.locations import open_collection
from tests.samples import make_export_row, frame, table
from tests.support import get_physical_plan, collect_sorted_rows, run_sql


@pytest.fixture
def space(spark, awkward_tables):
    return Workspace(spark, awkward_tables)


def test_load_reports_counts_and_stores_dictionaries(spark, space):
    rows = [
        make_export_row("b"),
        make_export_row("b"),
        make_export_row("a", "P2"),
        make_export_row("c", "P2"),
    ]
    export_df = frame(spark, [*rows, make_export_row("d", rating="n/a")], EXPORT_SCHEMA)
    collection = space.new_collection()
    dictionaries = space.new_table("ids", DICTIONARY_SCHEMA)
    assert load_export(export_df, collection, dictionaries) == (5, 4, 3)
    decoded_df = decode_ids(collection.read(), dictionaries.read())
    expected = [(0, "a", 0, "P2"), (1, "b", 1, "P1"), (2, "c", 0, "P2")]
    assert (
        collect_sorted_rows(
            decoded_df, REVIEW_COL, "review_id", PRODUCT_COL, "product_id"
        )
        == expected
    )


def test_load_is_unaffected_by_row_order_and_duplicates(space):
    collection = space.new_collection()
    dictionaries = space.new_table("ids", DICTIONARY_SCHEMA)
    report = load_export(space.export, collection, dictionaries)
    initial_rows = collect_sorted_rows(collection.read())
    load_export(
        space.export.union(space.export).repartition(5), collection, dictionaries
    )
    assert collect_sorted_rows(collection.read()) == initial_rows
    assert report == tuple(stage_counts(space.export).first())
    assert rejected_rows(space.export).count() == report.n_raw - report.n_unique


def test_interrupted_merge_completes_on_rerun(spark, space, awkward_tables):
    collection = space.new_collection(space.stored_documents)
    dictionaries = space.new_table("ids", DICTIONARY_SCHEMA)
    dictionaries.replace(space.dictionaries)
    with mock.patch.object(collection, "upsert", side_effect=OSError), pytest.raises(
        OSError
    ):
        merge_export(space.export, collection, dictionaries)
    expected_entries = collect_sorted_rows(dictionaries.read())
    expected_rows = collect_sorted_rows(
        loading.incremental_ingest(spark, awkward_tables).drop("action")
    )
    for _ in range(2):
        merge_export(space.export, collection, dictionaries)
        assert (
            collect_sorted_rows(collection.read()),
            collect_sorted_rows(dictionaries.read()),
        ) == (expected_rows, expected_entries)


def test_sharded_collection_preserves_layout_and_keys(spark, space, awkward_tables):
    sharded_df = loading.ingest_sharded_collection(spark, awkward_tables, n_shards=3)
    unsharded_df = loading.ingest_listings(spark, awkward_tables)
    assert collect_sorted_rows(
        sharded_df, *unsharded_df.columns
    ) == collect_sorted_rows(unsharded_df)
    assert (
        sharded_df.select("object_id").dropna().distinct().count()
        == unsharded_df.count()
    )
    assert {file.split("/")[-2] for file in sharded_df.inputFiles()} == {
        f"shard={n}" for n in range(3)
    }

    collection = open_collection(spark, space.path("sharded?shards=3"))
    collection.replace(space.stored_documents)
    dictionaries = space.new_table("ids", DICTIONARY_SCHEMA)
    dictionaries.replace(space.dictionaries)
    merge_export(space.export, collection, dictionaries)
    keys = collect_sorted_rows(collection.read(), REVIEW_COL, "object_id")
    assert len(dict(keys)) == len(keys)
    assert set(keys) > set(
        collect_sorted_rows(space.stored_documents, REVIEW_COL, "object_id")
    )


def test_id_encoding_matches_mllib_string_indexer(spark, as_if_large):
    rng = random.Random(0)
    ids = [("".join(rng.choices("aB19 ", k=rng.randrange(4))),) for _ in range(500)]
    ids_df = table(spark, ids, "user_id string")
    labels = StringIndexer(inputCol="user_id", outputCol="index").fit(ids_df).labels
    dictionaries_df = fit_dictionaries(ids_df, ["user_id"])
    assert collect_sorted_rows(dictionaries_df, "id_index", "raw_id") == list(
        enumerate(labels)
    )
    assert build_new_entries(ids_df, dictionaries_df, columns=["user_id"]).isEmpty()


def test_strict_encoding_rejects_unseen_ids_but_allows_nulls(
    spark, space, awkward_tables
):
    ids_df = space.export.select(*RAW_ID_COLUMNS)
    assert (
        len(encode_ids(ids_df, fit_dictionaries(ids_df), strict=True).collect())
        == ids_df.count()
    )
    with pytest.raises(PySparkException, match="unseen"):
        loading.encode_known_ids(spark, awkward_tables, strict=True).collect()


def test_listing_lookup_pushes_filters_down_to_scan(spark, awkward_tables):
    result_df = loading.listing_lookup(
        spark, awkward_tables, product_id_indexed=5, rating=None
    )
    assert collect_sorted_rows(result_df, REVIEW_COL) == [(6,)]
    assert "EqualTo(product_id_indexed,5), IsNull(rating)" in get_physical_plan(
        result_df
    )


def test_parsing_prunes_long_text_column(spark, awkward_tables):
    assert "about_product" not in get_physical_plan(
        loading.parse_listing_fields(spark, awkward_tables)
    )


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
def test_approx_distinct_id_counts_are_within_five_percent(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    exact_counts = run_sql(DISTINCT_IDS_SQL, tables_dir)
    approx_counts = collect_sorted_rows(audits.approx_distinct_ids(spark, tables_dir))
    for actual, row in zip(approx_counts, exact_counts.to_pylist(), strict=True):
        expected = tuple(row.values())
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)
