"""Streaming ingestion of raw messages, rejected messages, deduplicated sends and export rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    floor,
    sha2,
    unhex,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.types import BinaryType, LongType, StringType

from shelfwright.operators.cleaning import drop_incomplete, parse_fields
from shelfwright.operators.dedup import deduplicate_by_key
from shelfwright.operators.messages import (
    json_decode,
    select_rejected_messages,
    skip_empty_messages,
)
from shelfwright.schemas import (
    DOCUMENT_SCHEMA,
    NUMERIC_COLUMNS,
    PARTITION_COL,
    RAW_ID_COLUMNS,
    RECEIVED_SCHEMA,
    REQUIRED_COLUMNS,
    record,
)
from shelfwright.sources.shards import KeyedTable
from shelfwright.sources.tables import Table
from shelfwright.sources.topics import StartingOffsets, Topic
from shelfwright.streaming.job import StreamJob

# The hour is stored as a number so predicate pushdown can skip Parquet row groups and pages.
SEND_SCHEMA = record(*RECEIVED_SCHEMA, sent_hour=LongType(), digest=BinaryType())
# A batch with more distinct hours than this falls back to a full scan of the sends table.
MAX_LISTED_HOURS = 10_000

# The raw export text of each parsed column is also stored, as it decides which duplicate is kept.
SOURCE_TEXT_COLUMNS = {name: f"{name}_text" for name in ("category", *NUMERIC_COLUMNS)}
REVIEW_SCHEMA = record(
    *record(**dict.fromkeys(RAW_ID_COLUMNS, StringType())),
    *(field for field in DOCUMENT_SCHEMA if not field.name.endswith("_indexed")),
    **dict.fromkeys(SOURCE_TEXT_COLUMNS.values(), StringType()),
)


def ingest_messages(
    topic: Topic, target: Table, checkpoint: str, starting: StartingOffsets = "latest"
) -> StreamJob:
    """Build a job that appends non-empty messages, skipping the topic's backlog by default."""
    messages_df = skip_empty_messages(topic.subscribe(checkpoint, starting))
    return StreamJob(messages_df, checkpoint, target.append)


def route_rejects(topic: Topic, dead_letter_table: Table, checkpoint: str) -> StreamJob:
    """Build a job that appends invalid messages with their raw payload and rejection reason."""
    rejected_df = select_rejected_messages(
        json_decode(topic.subscribe(checkpoint, "earliest"))
    )
    return StreamJob(rejected_df, checkpoint, dead_letter_table.append)


def deduplicate_retries(topic: Topic, sends_table: Table, checkpoint: str) -> StreamJob:
    """Build a job that drops retries, appending the first message per timestamp, key and payload.

    A watermark would let late retries through or drop late sends, so the table serves as the
    deduplication state instead. Only digests for the hours present in the batch are read.
    """
    dedup_keys = ("sent_at", "msg_key", "msg_value")
    sent_micros = unix_micros("sent_at")
    digest_parts = array(
        sent_micros.cast("string"), sha2("msg_key", 256), sha2("msg_value", 256)
    )
    digest = unhex(sha2(array_join(digest_parts, " ", "null"), 256))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        deduped_df = deduplicate_by_key(
            batch_df, dedup_keys, ["msg_offset", PARTITION_COL]
        )
        deduped_df = deduped_df.withColumns(
            {"sent_hour": _sent_hour(), "digest": digest}
        )
        if sends_table.version() is not None:
            deduped_df = deduped_df.join(
                read_sends_for_hours(sends_table, batch_df), "digest", "left_anti"
            )
        sends_table.append(deduped_df.sortWithinPartitions("sent_hour"), label)

    return StreamJob(topic.subscribe(checkpoint, "earliest"), checkpoint, write_batch)


def read_sends_for_hours(sends_table: Table, messages_df: DataFrame) -> DataFrame:
    """Read stored sends for the hours in `messages_df`, or all sends above `MAX_LISTED_HOURS`."""
    hours = messages_df.select(_sent_hour()).distinct().take(MAX_LISTED_HOURS + 1)
    if len(hours) > MAX_LISTED_HOURS:
        return sends_table.read()
    return sends_table.read().filter(col("sent_hour").isin([hour for (hour,) in hours]))


def _sent_hour() -> Column:
    return floor(unix_seconds("sent_at") / 3600)


def _deduplicate_reviews(
    rows: DataFrame, key: str, _arrival: str | None = None
) -> DataFrame:
    """Keep the row whose export text sorts first for each review, regardless of arrival order."""
    order_cols = [
        SOURCE_TEXT_COLUMNS.get(name, name) for name in REQUIRED_COLUMNS if name != key
    ]
    return deduplicate_by_key(rows, [key], order_cols)


def review_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the target table for `ingest_exports`, with one typed row per raw review ID."""
    return KeyedTable(spark, path, REVIEW_SCHEMA, "review_id", _deduplicate_reviews)


def ingest_exports(
    exports_df: DataFrame, target: KeyedTable, checkpoint: str
) -> StreamJob:
    """Build a job that cleans export rows into a `review_table`, matching a single batch load."""
    source_text_cols = {
        text_col: col(name) for name, text_col in SOURCE_TEXT_COLUMNS.items()
    }
    parsed_df = parse_fields(drop_incomplete(exports_df).withColumns(source_text_cols))

    def write_batch(batch_df: DataFrame, label: str) -> None:
        target.upsert(_deduplicate_reviews(batch_df, target.key), label=label)

    return StreamJob(parsed_df, checkpoint, write_batch, target.bulk_load)
