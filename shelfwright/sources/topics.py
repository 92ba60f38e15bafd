"""Topics of keyed messages, backed by Kafka or by files when no broker is available."""

import json
import re
import time
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import LongType

from shelfwright.filesystem import FilePath
from shelfwright.operators.projection import conform_schema
from shelfwright.schemas import MESSAGE_SCHEMA, PARTITION_COL, RECEIVED_SCHEMA, record

StartingOffsets = Literal["earliest", "latest"]

# Default micro-batch size limits for reading a backlog. Topic options can override them.
BATCH_BYTES_PER_CORE = 2**27
BATCH_MESSAGES_PER_CORE = 500_000

_SEGMENT_SCHEMA = record(*MESSAGE_SCHEMA, segment=LongType())
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*")


class Topic(Protocol):
    """A topic read as `RECEIVED_SCHEMA`. Batches arrive in offset order within each partition."""

    def publish(self, messages_df: DataFrame) -> None:
        """Append messages with `msg_key` and `msg_value` columns."""

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def subscribe(
        self, checkpoint: str, starting: StartingOffsets = "latest"
    ) -> DataFrame:
        """Return a message stream. `starting` is ignored once `checkpoint` holds a position."""


class FileTopic:
    """A single-partition, single-writer topic stored as Parquet, with one segment folder per write.

    Completed segments are renamed into place, which requires atomic renames, as on HDFS. Files
    hold consecutive offset ranges and get modification times in offset order, so Spark's file
    source reads them in order. Rate limits in `options`, such as `maxFilesPerTrigger`, therefore
    preserve message order.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self._options = options or {}
        self._root = FilePath(spark, path)
        self._root.make_folder()

    def publish(self, messages_df: DataFrame) -> None:
        """Append `msg_key` and `msg_value` rows, assigning increasing offsets that may have gaps."""
        offset = monotonically_increasing_id() + self._end()["offset"]
        self._append(
            messages_df.withColumns(
                {"msg_offset": offset, "sent_at": current_timestamp()}
            )
        )

    def deliver(self, messages_df: DataFrame) -> None:
        """Append archived messages unchanged. Their offsets must exceed those in the topic."""
        self._append(messages_df.repartitionByRange("msg_offset"))

    def read(self) -> DataFrame:
        return _to_received_messages(
            self.spark.read.schema(_SEGMENT_SCHEMA).parquet(self._root.path)
        )

    def subscribe(
        self, checkpoint: str, starting: StartingOffsets = "latest"
    ) -> DataFrame:
        if starting not in ("earliest", "latest"):
            raise ValueError(f"start at 'earliest' or 'latest', not {starting!r}")
        start_marker = FilePath(self.spark, checkpoint) / "first-segment"
        if not start_marker.names():
            (
                start_marker / str(self._next_segment() if starting == "latest" else 0)
            ).make_folder()
        option_names = {name.lower() for name in self._options}
        if "latestfirst" in option_names:
            raise ValueError("latestFirst would let old messages overwrite new ones")
        reader = self.spark.readStream.schema(_SEGMENT_SCHEMA).options(**self._options)
        if not option_names & {"maxfilespertrigger", "maxbytespertrigger"}:
            reader = reader.option(
                "maxBytesPerTrigger",
                _default_parallelism(self.spark) * BATCH_BYTES_PER_CORE,
            )
        stream_df = reader.parquet(self._root.path)
        return _to_received_messages(
            stream_df.filter(col("segment") >= int(start_marker.names()[0]))
        )

    def _append(self, messages_df: DataFrame) -> None:
        """Write a new segment. Offsets must increase from each Spark partition to the next."""
        staging_path = self._root / f"_incoming-{uuid.uuid4().hex}"
        end_state = self._end()
        writer = conform_schema(messages_df, MESSAGE_SCHEMA).write.option(
            "maxRecordsPerFile", 0
        )
        writer.parquet(staging_path.path)
        staged_df = self.spark.read.schema(MESSAGE_SCHEMA).parquet(staging_path.path)
        min_offset, max_offset = staged_df.agg(
            F.min("msg_offset"), F.max("msg_offset")
        ).first()
        if min_offset is not None:
            if end_state["is_filled"] and min_offset < end_state["offset"]:
                raise ValueError(
                    f"offset {min_offset} does not follow those in {self._root.path}"
                )
            end_state |= {"offset": max_offset + 1, "is_filled": True}

        part_matches = filter(
            None, map(_PART_FILE_PATTERN.fullmatch, staging_path.names())
        )
        for part_match in sorted(part_matches, key=lambda match: int(match[1])):
            end_state["millis"] = max(end_state["millis"] + 1, time.time_ns() // 10**6)
            (staging_path / part_match[0]).set_modified(end_state["millis"])
        (staging_path / "_end").create_text(json.dumps(end_state))
        staging_path.rename(self._root / f"segment={self._next_segment()}")

    def _next_segment(self) -> int:
        names = (name for name in self._root.names() if name.startswith("segment="))
        return (
            max((int(name.removeprefix("segment=")) for name in names), default=-1) + 1
        )

    def _end(self) -> dict:
        """Return the next offset, the last file's modification time and whether any message exists."""
        last_segment = self._next_segment() - 1
        if last_segment < 0:
            return {"offset": 0, "millis": 0, "is_filled": False}
        return json.loads((self._root / f"segment={last_segment}/_end").read_text())


def _default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _to_received_messages(segments_df: DataFrame) -> DataFrame:
    return segments_df.drop("segment").withColumn(PARTITION_COL, lit(0))


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic accessed through Spark's Kafka connector, which must be on the classpath.

    Offsets are ordered only within a partition. Messages are keyed by review, so each review's
    messages stay in order. Jobs that compare messages across reviews do so per partition.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame) -> None:
        kafka_df = messages_df.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        kafka_df.write.format("kafka").options(
            **self.connection(topic=self.name)
        ).save()

    def read(self) -> DataFrame:
        options = self.connection(subscribe=self.name)
        return self.as_messages(
            self.spark.read.format("kafka").options(**options).load()
        )

    def subscribe(
        self, checkpoint: str, starting: StartingOffsets = "latest"
    ) -> DataFrame:
        max_offsets = str(_default_parallelism(self.spark) * BATCH_MESSAGES_PER_CORE)
        options = self.connection(
            subscribe=self.name,
            startingOffsets=starting,
            maxOffsetsPerTrigger=max_offsets,
        )
        return self.as_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def connection(self, **defaults: str) -> dict[str, str]:
        """Build the connector options. The topic's own options override `defaults`."""
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}

    @staticmethod
    def as_messages(kafka_df: DataFrame) -> DataFrame:
        """Select and rename the Kafka columns to match `RECEIVED_SCHEMA`."""
        selected_df = kafka_df.select(
            "offset", "timestamp", "key", "value", "partition"
        )
        return selected_df.toDF(*RECEIVED_SCHEMA.names)
