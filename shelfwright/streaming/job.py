"""Streaming job execution with idempotent micro-batch writes."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwright.scratch import scratch_scope


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its checkpoint and the function that writes each micro-batch.

    `write_batch` receives the batch and a label that is stable across replays. Tables skip a label
    that is already committed, which turns at-least-once delivery into exactly-once writes. A
    backlog is processed inside `bulk_load` to avoid rewriting the target for each batch.
    """

    stream: DataFrame
    checkpoint: str
    write_batch: Callable[[DataFrame, str], None]
    bulk_load: Callable[[], AbstractContextManager[None]] = nullcontext

    def drain(self) -> None:
        """Process all data available since the checkpoint, then stop."""
        with self.bulk_load():
            self._writer().trigger(availableNow=True).start().awaitTermination()

    def skip_backlog(self) -> None:
        """Advance the checkpoint past all available data without reading or writing it."""
        replace(self, write_batch=lambda batch_df, label: None).drain()

    @contextmanager
    def running(self, interval: str = "0 seconds") -> Iterator[StreamingQuery]:
        """Run the query until the context exits, triggering at most one batch per `interval`."""
        query = self._writer().trigger(processingTime=interval).start()
        try:
            yield query
        finally:
            query.stop()

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.outputMode("append").foreachBatch(
            self._run_batch
        )
        return writer.option("checkpointLocation", self.checkpoint)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint never reuses a label.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if query_id is None:
            raise RuntimeError(
                "the batch cannot be labelled, since its query's id is unknown"
            )
        with scratch_scope():
            self.write_batch(batch_df, f"{query_id}.{batch_id}")
