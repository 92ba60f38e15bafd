"""Batch jobs for a topic: publish the collection, and read or compact the message archive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnotnull, isnull, lit, max_by, struct

from shelfwright.operators.messages import (
    select_valid_messages,
    json_decode,
    json_encode,
)
from shelfwright.operators.sizing import repartition_for_parallelism
from shelfwright.schemas import LISTING_SCHEMA, MESSAGE_SCHEMA, REVIEW_COL
from shelfwright.sources.tables import DocumentStore
from shelfwright.sources.topics import Topic


def publish_collection(collection: DocumentStore, topic: Topic) -> None:
    """Publish every document as a JSON message keyed by review id, in a single job."""
    topic.publish(
        json_encode(
            repartition_for_parallelism(collection.read(LISTING_SCHEMA), REVIEW_COL)
        )
    )


def listing_history(messages: DataFrame) -> DataFrame:
    """Decode every valid message into a typed listing with its offset and timestamp."""
    return select_valid_messages(
        json_decode(repartition_for_parallelism(messages, "msg_offset"))
    )


def compact_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per key with its `n_superseded` count, plus all null-key messages.

    A key is dropped entirely if its latest message is a tombstone (null payload).
    """
    latest = (
        messages.filter(isnotnull("msg_key"))
        .groupBy("msg_key")
        .agg(
            max_by(struct("msg_offset", "sent_at", "msg_value"), "msg_offset").alias(
                "newest"
            ),
            (count("*") - 1).alias("n_superseded"),
        )
        .select("msg_key", "newest.*", "n_superseded")
    )
    null_key_messages = messages.filter(isnull("msg_key")).select(
        *MESSAGE_SCHEMA.names, lit(0).alias("n_superseded")
    )
    return null_key_messages.unionByName(latest.filter(isnotnull("msg_value")))
