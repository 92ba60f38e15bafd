"""Price consumer: score each listing from the topic and upsert it into the index."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when
from pyspark.sql.types import FloatType, LongType

from shelfwright.operators.dedup import latest_row, latest_values
from shelfwright.operators.messages import (
    select_valid_messages,
    json_decode,
    select_rejected_messages,
)
from shelfwright.schemas import REVIEW_COL, record
from shelfwright.scratch import cached, materialize
from shelfwright.sources.models import ModelStore
from shelfwright.sources.shards import KeyedTable
from shelfwright.sources.tables import DocumentStore, Table
from shelfwright.sources.topics import StartingOffsets, Topic
from shelfwright.streaming.job import StreamJob

LATEST_PRICE_SCHEMA = record(
    review_id_indexed=LongType(),
    last_offset=LongType(),
    discounted_price=FloatType(),
    optimized_price=FloatType(),
    model_version=LongType(),
)
LEDGER_SCHEMA = record(*LATEST_PRICE_SCHEMA, n_applied=LongType())


def build_price_consumer(
    topic: Topic,
    model_store: ModelStore,
    index: DocumentStore,
    checkpoint: str,
    dead_letter_table: Table | None = None,
    starting: StartingOffsets = "earliest",
) -> StreamJob:
    """Build a job that decodes, scores and upserts each micro-batch.

    Invalid messages go to `dead_letter_table`, if given, and empty messages are dropped. Each batch
    uses the latest model at the time it starts, so saving a model updates a running consumer unless
    its store comes from `get_or_pin_model`. Besides listing fields and `optimized_price`, the index
    may have the provenance columns `last_offset`, `model_version` and `n_applied`.
    """

    def score_and_upsert(decoded_df: DataFrame, label: str) -> None:
        version, forest = model_store.current()
        provenance_cols = {
            "last_offset": col("msg_offset"),
            "model_version": lit(version),
            "n_applied": lit(1),
        }
        scored_df = forest.score(select_valid_messages(decoded_df)).withColumns(
            provenance_cols
        )
        index.upsert(scored_df, sequence="msg_offset", label=label)

    def upsert_or_reject(decoded_df: DataFrame, label: str) -> None:
        invalid_payload = when(isnotnull("reason"), col("msg_value"))
        with cached(decoded_df.withColumn("msg_value", invalid_payload)) as cached_df:
            dead_letter_table.append(select_rejected_messages(cached_df), label)
            score_and_upsert(cached_df, label)

    stream_df = json_decode(topic.subscribe(checkpoint, starting))
    write_batch = score_and_upsert if dead_letter_table is None else upsert_or_reject
    return StreamJob(stream_df, checkpoint, write_batch, index.bulk_load)


def stream_upsert(
    stream_df: DataFrame,
    target: DocumentStore,
    checkpoint: str,
    sequence: str = "msg_offset",
) -> StreamJob:
    """Build a job that upserts each field's non-null value with the highest `sequence` per key.

    Unlike a topic, the stream may arrive out of order. The `sequence` of every applied value is
    stored with the checkpoint, so stale values are ignored without the target needing a sequence
    column. Values in the target that predate the stream are always overwritten by updates.
    """
    key = target.key
    value_cols = [name for name in stream_df.columns if name != key]
    seq_cols = {
        f"{name}_sequence": when(isnotnull(name), col(sequence)) for name in value_cols
    }
    sequenced_df = stream_df.withColumns(seq_cols)
    schema = sequenced_df.select(key, *seq_cols).schema
    merge_fn = partial(latest_values, aggregates=dict.fromkeys(seq_cols, F.max))
    state_table = KeyedTable(
        stream_df.sparkSession, f"{checkpoint}/applied", schema, key, merge_fn
    )

    def null_if_stale(value_col: str, seq_col: str) -> Column:
        return when(col(seq_col) < col("_applied")[seq_col], None).otherwise(
            col(value_col)
        )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        latest_df = materialize(merge_fn(batch_df, key, sequence), "newest-values")
        state_df = state_table.read_keys(latest_df).select(
            key, struct(*seq_cols).alias("_applied")
        )
        updates_df = latest_df.join(state_df, key, "left").select(
            key, *map(null_if_stale, value_cols, seq_cols)
        )
        target.upsert(updates_df.toDF(key, *value_cols), label=label)
        state_table.upsert(latest_df, label=label)

    return StreamJob(sequenced_df, checkpoint, write_batch, target.bulk_load)


def open_latest_prices(spark: SparkSession, path: str) -> KeyedTable:
    """Open a narrow index of the prices and model version for each review's latest message."""
    return KeyedTable(spark, path, LATEST_PRICE_SCHEMA, REVIEW_COL, latest_row)


def open_price_ledger(spark: SparkSession, path: str) -> KeyedTable:
    """Open a narrow index that also counts messages per review, to detect loss or duplication."""
    merge_fn = partial(latest_values, aggregates={"n_applied": F.sum})
    return KeyedTable(spark, path, LEDGER_SCHEMA, REVIEW_COL, merge_fn)
