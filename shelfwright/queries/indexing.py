"""Queries that populate and maintain the search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, lit

from shelfwright.operators.cleaning import clean_export
from shelfwright.operators.encoding import decode_ids, fit_dictionaries
from shelfwright.operators.projection import union_all
from shelfwright.plans import index_upkeep, refresh
from shelfwright.queries.workspace import Workspace
from shelfwright.schemas import (
    DICTIONARY_SCHEMA,
    PRICE_FEATURES,
    PRODUCT_COL,
    RAW_ID_COLUMNS,
    REVIEW_COL,
    USER_COL,
)
from shelfwright.sources.shards import KeyedTable

IMPOSSIBLE_FIGURES = "rating > 5 OR discounted_price > actual_price"


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export, truncate the index, then publish, score and upsert all listings."""
    workspace = Workspace(spark, data_dir)
    index = workspace.new_index(workspace.index_documents)
    refresh.full_refresh(
        workspace.export,
        workspace.new_collection(),
        workspace.new_table("dictionaries", DICTIONARY_SCHEMA),
        workspace.topic,
        workspace.models,
        index,
        workspace.checkpoint,
    )
    numeric_columns = "discounted_price", *PRICE_FEATURES, "optimized_price"
    return index.read().select(PRODUCT_COL, USER_COL, REVIEW_COL, *numeric_columns)


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the collection into the index and label documents as inserted, updated or unchanged."""
    workspace = Workspace(spark, data_dir)
    index = workspace.new_index(workspace.index_documents)
    before_df = index.read()
    index.upsert(workspace.listings)
    return index_upkeep.classify_upserts(before_df, index.read())


def delete_by_query(
    spark: SparkSession, data_dir: str, condition: str = IMPOSSIBLE_FIGURES
) -> DataFrame:
    """Delete the documents matching a SQL condition and return the updated index."""
    workspace = Workspace(spark, data_dir)
    index = workspace.new_index(workspace.index_documents)
    index.delete_where(expr(condition))
    return index.read()


def purge_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create two indexes, purge only the search index, and report row counts before and after."""
    workspace = Workspace(spark, data_dir)
    documents_by_index = {
        "search_index": workspace.index_documents,
        "stored_listings": workspace.stored_documents,
    }
    indexes = {
        name: KeyedTable(spark, workspace.path(name), None, REVIEW_COL)
        for name in documents_by_index
    }
    for name, documents_df in documents_by_index.items():
        indexes[name].replace(documents_df)

    (purge_result,) = index_upkeep.purge_indexes(
        {"search_index": indexes["search_index"]}
    )
    if purge_result.error:
        raise RuntimeError(
            f"could not purge {purge_result.index_name}: {purge_result.error}"
        )

    def build_report(name: str) -> DataFrame:
        after_df = indexes[name].read()
        n_deleted = purge_result.n_deleted if name == purge_result.index_name else 0
        return after_df.agg(count("*").alias("n_after")).select(
            lit(name).alias("index_name"),
            documents_by_index[name].agg(count("*")).scalar().alias("n_before"),
            lit(n_deleted).cast("long").alias("n_deleted"),
            "n_after",
            lit(len(after_df.columns)).alias("n_columns"),
        )

    return union_all(map(build_report, indexes))


def index_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the index against the collection and return the mismatched reviews."""
    workspace = Workspace(spark, data_dir)
    return index_upkeep.reconcile(workspace.listings, workspace.index_documents)


def index_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and insert the stored documents that are missing from the index."""
    workspace = Workspace(spark, data_dir)
    index = workspace.new_index(workspace.index_documents)
    existing_keys_df = index.read().select(REVIEW_COL, lit(True).alias("_was_indexed"))
    index_upkeep.backfill(index, workspace.listings, workspace.models.load())
    is_backfilled = isnull("_was_indexed").alias("backfilled")
    joined_df = index.read().join(existing_keys_df, REVIEW_COL, "left")
    return joined_df.select(
        REVIEW_COL, PRODUCT_COL, "discounted_price", "optimized_price", is_backfilled
    )


def rescore_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the index with the current model and return the previous and new optimized prices."""
    workspace = Workspace(spark, data_dir)
    index = workspace.new_index(workspace.index_documents)
    previous_prices_df = index.read().select(
        REVIEW_COL, col("optimized_price").alias("previous_price")
    )
    index_upkeep.rescore(index, workspace.models.load())
    joined_df = index.read().join(previous_prices_df, REVIEW_COL, "left")
    return joined_df.select(REVIEW_COL, "previous_price", "optimized_price")


def renumber_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remap the index to the ids a full load of the export assigns, instead of purging it."""
    workspace = Workspace(spark, data_dir)
    index = workspace.new_index(workspace.index_documents)
    index_upkeep.remap_index_ids(
        index, workspace.dictionaries, fit_dictionaries(clean_export(workspace.export))
    )
    return index.read()


def dictionary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unused dictionary entries and referenced ids that cannot be decoded."""
    workspace = Workspace(spark, data_dir)
    encoded_dfs = workspace.listings, workspace.index_documents
    return index_upkeep.dictionary_coverage(workspace.dictionaries, *encoded_dfs)


def restore_raw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the index's optimized prices to a table with ids decoded to their source values."""
    workspace = Workspace(spark, data_dir)
    prices_df = workspace.index_documents.select(
        PRODUCT_COL, USER_COL, REVIEW_COL, "optimized_price"
    )
    decoded_df = decode_ids(prices_df, workspace.dictionaries)
    return workspace.store(
        "shop-prices", decoded_df.select(REVIEW_COL, *RAW_ID_COLUMNS, "optimized_price")
    )
