"""Individual steps of the three main jobs, as standalone queries for debugging and benchmarking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, isnull, when

from shelfwright.functions import parsing, text
from shelfwright.operators import (
    cleaning,
    dedup,
    encoding,
    forest,
    messages,
    ordering,
    projection,
)
from shelfwright.operators.hashed_vectors import term_counts, explode_vectors
from shelfwright.plans import similarity
from shelfwright.plans.messaging import listing_history, publish_collection
from shelfwright.queries.replay import replay
from shelfwright.queries.workspace import Workspace
from shelfwright.schemas import (
    DECIMAL_COLUMNS,
    DESCRIPTION_COL,
    INDEX_SCHEMA,
    LINK_COLUMNS,
    PARTITION_COL,
    PRODUCT_COL,
    RAW_ID_COLUMNS,
    REVIEW_COL,
    indexed,
)
from shelfwright.sources.locations import open_index
from shelfwright.streaming import consumer, intake


def collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full collection with the listing schema."""
    return Workspace(spark, data_dir).listings


def collection_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a collection with the search index documents and return its contents."""
    workspace = Workspace(spark, data_dir)
    collection = workspace.new_collection(workspace.stored_documents)
    collection.replace(workspace.index_documents)
    return collection.read()


def hash_partitioned_write(
    spark: SparkSession, data_dir: str, n_shards: int = 8
) -> DataFrame:
    """Write the index hash-partitioned by review ID and count the documents in each shard."""
    workspace = Workspace(spark, data_dir)
    index = open_index(spark, workspace.path(f"index?shards={n_shards}"))
    index.replace(workspace.index_documents)
    return index.read_shards().groupBy("shard").agg(count("*").alias("n_documents"))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the export's link columns and rename `category` to `category_path`."""
    export_df = Workspace(spark, data_dir).export
    return projection.project_columns(
        export_df, drop=LINK_COLUMNS, rename={"category": "category_path"}
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the stored documents to the index schema, filling missing columns with nulls."""
    return projection.conform_schema(
        Workspace(spark, data_dir).stored_documents, INDEX_SCHEMA
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the documents to the default anchor product for similarity searches."""
    listings_df = Workspace(spark, data_dir).listings
    return projection.filter_equals(
        listings_df, product_id_indexed=similarity.DEFAULT_ANCHOR
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop export rows with a missing or unparseable value in any required column."""
    return cleaning.drop_incomplete(Workspace(spark, data_dir).export)


def parse_decimal_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw price, discount and rating in the export with its parsed value."""
    unpivoted_df = Workspace(spark, data_dir).export.unpivot(
        "review_id", list(DECIMAL_COLUMNS), "field", "text"
    )
    return unpivoted_df.withColumn("number", parsing.parse_decimal_text("text"))


def parse_count_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw rating count in the export with its parsed value."""
    raw_counts_df = Workspace(spark, data_dir).export.selectExpr(
        "review_id", "rating_count AS text"
    )
    return raw_counts_df.withColumn("number", parsing.parse_count_text("text"))


def split_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category path in the export with an array of its levels."""
    categories_df = Workspace(spark, data_dir).export.select("review_id", "category")
    return categories_df.withColumn("category_list", parsing.split_category("category"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate complete export rows by review ID, counting the copies, and parse the fields."""
    complete_df = cleaning.drop_incomplete(Workspace(spark, data_dir).export)
    return cleaning.parse_fields(
        dedup.deduplicate_by_key(complete_df, ["review_id"], count_as="n_copies")
    )


def frequency_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ID dictionaries on the export and return each row's raw and encoded IDs."""
    ids_df = Workspace(spark, data_dir).export.select(*RAW_ID_COLUMNS)
    encoded_df = encoding.encode_ids(ids_df, encoding.fit_dictionaries(ids_df))
    return encoded_df.select(*RAW_ID_COLUMNS, *map(indexed, RAW_ID_COLUMNS))


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored document to a message key and JSON payload, cast to strings."""
    encoded_df = messages.json_encode(Workspace(spark, data_dir).listings)
    return encoded_df.select(*(col(name).cast("string") for name in encoded_df.columns))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the collection to the topic and read the listings back."""
    workspace = Workspace(spark, data_dir)
    publish_collection(workspace.collection, workspace.topic)
    return listing_history(workspace.topic.read()).drop(
        "msg_offset", "sent_at", PARTITION_COL
    )


def topic_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic from the earliest offset and list the non-empty messages received."""
    workspace = Workspace(spark, data_dir)
    archive_df = workspace.messages
    sink = workspace.new_table("inbox", archive_df.schema)
    replay(
        archive_df,
        workspace.topic,
        intake.ingest_messages(workspace.topic, sink, workspace.checkpoint, "earliest"),
    )
    return sink.read().select(
        "msg_offset", "sent_at", messages.payload_size().alias("n_bytes")
    )


def skip_empty_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset and payload size of each non-empty archived message."""
    non_empty_df = messages.skip_empty_messages(Workspace(spark, data_dir).messages)
    return non_empty_df.select("msg_offset", messages.payload_size().alias("n_bytes"))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each payload and return its review ID, or the reason it is invalid."""
    decoded_df = messages.json_decode(Workspace(spark, data_dir).messages)
    review_id = when(isnull("reason"), col(REVIEW_COL)).alias(REVIEW_COL)
    return decoded_df.select("msg_offset", review_id, "reason")


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the price model's features from each valid message."""
    history_df = listing_history(Workspace(spark, data_dir).messages)
    return history_df.select("msg_offset", *forest.price_features())


def price_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message with the saved price model."""
    workspace = Workspace(spark, data_dir)
    scored_df = workspace.models.load().score(listing_history(workspace.messages))
    return scored_df.select("msg_offset", REVIEW_COL, "optimized_price")


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of valid messages into the index without scoring, and return the index."""
    workspace = Workspace(spark, data_dir)
    index = workspace.new_index(workspace.index_documents)
    listings_df = listing_history(
        workspace.topic.subscribe(workspace.checkpoint, "earliest")
    )
    replay(
        workspace.messages,
        workspace.topic,
        consumer.stream_upsert(listings_df, index, workspace.checkpoint),
    )
    return index.read()


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document's description."""
    listings_df = Workspace(spark, data_dir).listings
    return listings_df.select(
        REVIEW_COL, text.tokenize(DESCRIPTION_COL).alias("tokens")
    )


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's term frequency per hash bucket."""
    term_counts_df = term_counts(Workspace(spark, data_dir).listings)
    return term_counts_df.select(REVIEW_COL, explode_vectors(term_count="counts"))


def idf_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's TF-IDF weight per hash bucket."""
    vectors_df = similarity.build_document_vectors(Workspace(spark, data_dir).listings)
    return vectors_df.select(REVIEW_COL, explode_vectors(tfidf="tfidf"))


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each document's L2-normalized vector."""
    vectors_df = similarity.build_document_vectors(Workspace(spark, data_dir).listings)
    return vectors_df.select(REVIEW_COL, explode_vectors(unit_weight="unit"))


def cosine_to_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's cosine similarity to product 1, without ranking."""
    return similarity.cosine_to_anchor(Workspace(spark, data_dir).listings)


def rank_top_k(
    spark: SparkSession, data_dir: str, k: int = similarity.PAGE_SIZE
) -> DataFrame:
    """Return the `k` index documents with the highest optimized prices."""
    prices_df = Workspace(spark, data_dir).index_documents.select(
        PRODUCT_COL, REVIEW_COL, "optimized_price"
    )
    return ordering.rank_top_k(prices_df, [desc("optimized_price"), REVIEW_COL], k)
