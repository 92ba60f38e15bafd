"""Queries for the topic's producer, consumers and archive.

Queries on archived messages replay them in batches, stopping and restarting between batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    inline,
    json_object_keys,
    sort_array,
    xxhash64,
)

from shelfwright.operators.messages import REJECT_SCHEMA, payload_size
from shelfwright.plans import messaging
from shelfwright.plans.similarity import DEFAULT_ANCHOR
from shelfwright.queries.replay import (
    drain_without_commit,
    split_by_offset_range,
    replay,
    split_after,
)
from shelfwright.queries.workspace import Workspace
from shelfwright.schemas import DOCUMENT_SCHEMA, PARTITION_COL, REVIEW_COL
from shelfwright.sources.exports import read_export_stream
from shelfwright.streaming import intake, monitors
from shelfwright.streaming.consumer import build_price_consumer, open_price_ledger
from shelfwright.streaming.job import StreamJob


def publish_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the collection and return each message with its parsed payload fields."""
    workspace = Workspace(spark, data_dir)
    messaging.publish_collection(workspace.collection, workspace.topic)
    messages_df = workspace.topic.read().select(
        *(col(name).cast("string") for name in ("msg_key", "msg_value"))
    )
    return messages_df.select(
        "*",
        sort_array(json_object_keys("msg_value")).alias("field_names"),
        inline(array(from_json("msg_value", DOCUMENT_SCHEMA))),
    )


def price_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the collection to the topic, then score the messages and write them to a new index."""
    workspace = Workspace(spark, data_dir)
    index = workspace.new_index()
    messaging.publish_collection(workspace.collection, workspace.topic)
    build_price_consumer(
        workspace.topic, workspace.models, index, workspace.checkpoint
    ).drain()
    return index.read()


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and upsert every valid message, then return the updated search index."""
    workspace = Workspace(spark, data_dir)
    index = workspace.new_index(workspace.index_documents)
    rejects_table = workspace.new_table("rejects", REJECT_SCHEMA)
    consumer = build_price_consumer(
        workspace.topic, workspace.models, index, workspace.checkpoint, rejects_table
    )
    replay(workspace.messages, workspace.topic, consumer)
    return index.read()


def price_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a consumer crash and recovery, then return each review's applied message count."""
    workspace = Workspace(spark, data_dir)
    models = workspace.models

    def create_consumer() -> StreamJob:
        ledger = open_price_ledger(spark, workspace.path("ledger"))
        return build_price_consumer(
            workspace.topic, models, ledger, workspace.checkpoint
        )

    pre_crash_df, uncommitted_df, downtime_df = split_by_offset_range(
        workspace.messages, 3
    )
    workspace.topic.deliver(pre_crash_df)
    create_consumer().drain()
    workspace.topic.deliver(uncommitted_df)
    drain_without_commit(create_consumer())
    workspace.topic.deliver(downtime_df)
    create_consumer().drain()
    ledger_df = open_price_ledger(spark, workspace.path("ledger")).read()
    return ledger_df.select(
        REVIEW_COL, "n_applied", "last_offset", "discounted_price", "optimized_price"
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of every listing on the topic to a typed history table."""
    workspace = Workspace(spark, data_dir)
    return workspace.store("history", messaging.listing_history(workspace.messages))


def topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted archive that keeps only the latest message for each key."""
    workspace = Workspace(spark, data_dir)
    compacted_df = workspace.store(
        "compacted", messaging.compact_messages(workspace.messages)
    )
    return compacted_df.select(
        "msg_offset", payload_size().alias("n_bytes"), "n_superseded"
    )


def subscribe_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe halfway through the topic, restart the consumer once, and return received messages."""
    workspace = Workspace(spark, data_dir)
    messages_df = workspace.messages
    backlog_df, new_messages_df = split_after(messages_df, messages_df.count() // 2)
    inbox_table = workspace.new_table("inbox", messages_df.schema)
    uptime_df, downtime_df = split_by_offset_range(new_messages_df, 2)

    workspace.topic.deliver(backlog_df)
    with intake.ingest_messages(
        workspace.topic, inbox_table, workspace.checkpoint
    ).running() as query:
        workspace.topic.deliver(uptime_df)
        query.processAllAvailable()
    workspace.topic.deliver(downtime_df)
    intake.ingest_messages(workspace.topic, inbox_table, workspace.checkpoint).drain()
    return inbox_table.read().select(
        "msg_offset", "sent_at", payload_size().alias("n_bytes")
    )


def stream_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route invalid messages to a dead-letter table, each with its rejection reason."""
    workspace = Workspace(spark, data_dir)
    rejects_table = workspace.new_table("rejects", REJECT_SCHEMA)
    job = intake.route_rejects(workspace.topic, rejects_table, workspace.checkpoint)
    replay(workspace.messages, workspace.topic, job)
    return rejects_table.read().select(
        "msg_offset", "reason", payload_size().alias("n_bytes")
    )


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries on the topic, regardless of how late they arrive."""
    workspace = Workspace(spark, data_dir)
    deduplicated_table = workspace.new_table("sends", intake.SEND_SCHEMA)
    replay(
        workspace.messages,
        workspace.topic,
        intake.deduplicate_retries(
            workspace.topic, deduplicated_table, workspace.checkpoint
        ),
    )
    return deduplicated_table.read().select(
        "msg_offset", "sent_at", payload_size().alias("n_bytes")
    )


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly topic metrics: volume and counts of empty, keyless and late messages."""
    workspace = Workspace(spark, data_dir)
    metrics_table = monitors.health_table(spark, workspace.path("hours"))
    replay(
        workspace.messages,
        workspace.topic,
        monitors.monitor_topic_health(
            workspace.topic, metrics_table, workspace.checkpoint
        ),
    )
    return metrics_table.read()


def stream_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event for each message that changes a product's discounted price."""
    workspace = Workspace(spark, data_dir)
    events_table = workspace.new_table("events", monitors.PRICE_CHANGE_SCHEMA)
    job = monitors.price_changes(workspace.topic, events_table, workspace.checkpoint)
    replay(workspace.messages, workspace.topic, job)
    return events_table.read().drop(PARTITION_COL)


def stream_department_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track mean discounted and optimized prices per department using each review's latest state."""
    workspace = Workspace(spark, data_dir)
    summary_table = workspace.new_table("summary", monitors.DEPARTMENT_SCHEMA)
    job = monitors.monitor_department_prices(
        workspace.topic, workspace.models, summary_table, workspace.checkpoint
    )
    replay(workspace.messages, workspace.topic, job)
    return summary_table.read().drop("bands")


def stream_anchor_similarity(
    spark: SparkSession, data_dir: str, anchor_id: int = DEFAULT_ANCHOR
) -> DataFrame:
    """Score each incoming listing's similarity to the anchor product.

    IDF weights are fitted on the stored collection.
    """
    workspace = Workspace(spark, data_dir)
    scores_table = workspace.new_table("scores", monitors.SIMILARITY_SCHEMA)
    job = monitors.monitor_anchor_similarity(
        workspace.topic,
        workspace.listings,
        anchor_id,
        scores_table,
        workspace.checkpoint,
    )
    replay(workspace.messages, workspace.topic, job)
    return scores_table.read()


def stream_ingest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the export as a file stream that arrives in two batches."""
    workspace = Workspace(spark, data_dir)
    export_df = workspace.export
    landing_dir = workspace.path("arrivals")
    reviews_table = intake.review_table(spark, workspace.path("reviews"))
    in_first_batch = xxhash64(*export_df.columns) < 0
    for batch_df in (
        export_df.filter(in_first_batch),
        export_df.filter(~in_first_batch),
    ):
        batch_df.write.mode("append").parquet(landing_dir)
        stream_df = read_export_stream(spark, landing_dir, "parquet")
        intake.ingest_exports(stream_df, reviews_table, workspace.checkpoint).drain()
    return reviews_table.read().drop(*intake.SOURCE_TEXT_COLUMNS.values())
