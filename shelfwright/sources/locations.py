"""Open collections, indexes and topics from a path or a service URL."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shelfwright.schemas import (
    DOCUMENT_SCHEMA,
    INDEX_SCHEMA,
    REVIEW_COL,
    STORE_KEY,
    STORED_SCHEMA,
)
from shelfwright.sources.services import open_elastic_index, open_mongo_collection
from shelfwright.sources.shards import KeyedTable
from shelfwright.sources.tables import DocumentStore
from shelfwright.sources.topics import FileTopic, KafkaTopic, Topic

# Maven package to pass to `spark-submit --packages` for each URL scheme.
CONNECTOR_PACKAGES = {
    "kafka": "org.apache.spark:spark-sql-kafka-0-10_2.13",
    "mongodb": "org.mongodb.spark:mongo-spark-connector_2.13",
    "es": "org.elasticsearch:elasticsearch-spark-30_2.13",
}


def open_collection(spark: SparkSession, location: str) -> DocumentStore:
    """Open the collection at a path or at `mongodb://host:port/database.collection?option=value`.

    A new collection at `path?shards=16` is sharded by `STORE_KEY`, and that layout is persisted.
    """
    url = urlsplit(location)
    if url.scheme in ("mongodb", "mongodb+srv"):
        database, _, collection = url.path.strip("/").partition(".")
        return open_mongo_collection(
            spark, url._replace(path="/").geturl(), database, collection
        )
    path, n_shards = _parse_folder_location(location)
    schema, key = (
        (STORED_SCHEMA, STORE_KEY) if n_shards else (DOCUMENT_SCHEMA, REVIEW_COL)
    )
    return KeyedTable(spark, path, schema, key, n_shards=n_shards)


def open_index(
    spark: SparkSession, location: str, schema: StructType | None = INDEX_SCHEMA
) -> DocumentStore:
    """Open the search index at `path?shards=16` or `es://host:port/index?option=value`.

    If `schema` is None, a file-based index keeps its existing columns.
    """
    url = urlsplit(location)
    if url.scheme == "es":
        return open_elastic_index(
            spark, url.netloc, url.path.strip("/"), **dict(parse_qsl(url.query))
        )
    path, n_shards = _parse_folder_location(location)
    return KeyedTable(spark, path, schema, REVIEW_COL, n_shards=n_shards)


def open_topic(spark: SparkSession, location: str) -> Topic:
    """Open the topic at `path?option=value` or `kafka://host:port/topic?option=value`."""
    url = urlsplit(location)
    options = dict(parse_qsl(url.query))
    if url.scheme == "kafka":
        return KafkaTopic(spark, url.netloc, url.path.strip("/"), options)
    return FileTopic(spark, location.partition("?")[0], options)


def _parse_folder_location(location: str) -> tuple[str, int | None]:
    path, _, query = location.partition("?")
    n_shards = dict(parse_qsl(query)).get("shards")
    return path, n_shards and int(n_shards)
