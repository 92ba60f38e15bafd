"""Queries for TF-IDF vectorization and similarity search over product descriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwright.operators.hashed_vectors import explode_vectors
from shelfwright.plans import similarity
from shelfwright.plans.similarity import DEFAULT_ANCHOR, PAGE_SIZE, WIDE_BUCKETS
from shelfwright.queries.workspace import Workspace
from shelfwright.schemas import REVIEW_COL


def similar_products(
    spark: SparkSession,
    data_dir: str,
    anchor_id: int = DEFAULT_ANCHOR,
    k: int = PAGE_SIZE,
) -> DataFrame:
    """Return the top `k` documents by description similarity to the anchor product."""
    return similarity.similar_documents(
        Workspace(spark, data_dir).listings, anchor_id, k
    )


def anchor_similarity_ranking(
    spark: SparkSession, data_dir: str, anchor_id: int = DEFAULT_ANCHOR
) -> DataFrame:
    """Rank all documents in the collection by similarity to the anchor product."""
    return similarity.rank_documents(Workspace(spark, data_dir).listings, anchor_id)


def similar_products_wide(
    spark: SparkSession, data_dir: str, n_buckets: int = WIDE_BUCKETS
) -> DataFrame:
    """Find the distinct products nearest product 1, using more buckets to limit hash collisions."""
    listings_df = Workspace(spark, data_dir).listings
    return similarity.find_similar_distinct_products(listings_df, n_buckets=n_buckets)


def similar_products_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products most similar to each request's anchor in a single batch."""
    workspace = Workspace(spark, data_dir)
    return similarity.find_similar_products_batch(
        workspace.listings, workspace.requests
    )


def all_product_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of the approximate nearest neighbours of every product."""
    workspace = Workspace(spark, data_dir)
    return workspace.store(
        "neighbours", similarity.find_product_neighbours(workspace.listings)
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products that best match each request's search phrase."""
    workspace = Workspace(spark, data_dir)
    return similarity.search_phrases(workspace.listings, workspace.requests)


def cheaper_alternatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar products that cost less than each request's anchor."""
    workspace = Workspace(spark, data_dir)
    return similarity.cheaper_alternatives(workspace.listings, workspace.requests)


def description_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description token with the number of distinct tokens in its hash bucket."""
    return similarity.build_token_vocabulary(Workspace(spark, data_dir).listings)


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store each hash bucket's inverse document frequency."""
    workspace = Workspace(spark, data_dir)
    return workspace.store(
        "idf", similarity.fit_document_idf(workspace.listings).as_table(spark)
    )


def description_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the document vectors and return their term counts, TF-IDF and normalized weights."""
    workspace = Workspace(spark, data_dir)
    vectors_df = workspace.store(
        "vectors", similarity.build_document_vectors(workspace.listings)
    )
    entries_df = vectors_df.select(
        REVIEW_COL,
        explode_vectors(term_count="counts", tfidf="tfidf", unit_weight="unit"),
    )
    return entries_df.withColumn("term_count", col("term_count").cast("long"))
