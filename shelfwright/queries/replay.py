"""Replay archived messages through a streaming job, e.g. for a backfill or a recovery test."""

from dataclasses import replace
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfwright.operators.ordering import number_rows
from shelfwright.scratch import scratch_scope
from shelfwright.sources.topics import FileTopic
from shelfwright.streaming.job import StreamJob


def split_by_offset_range(archive_df: DataFrame, n_parts: int) -> list[DataFrame]:
    """Split the archive into `n_parts` consecutive, equal-width offset ranges."""
    min_offset, max_offset = archive_df.agg(
        F.min("msg_offset"), F.max("msg_offset")
    ).first()
    if min_offset is None:
        return [archive_df] * n_parts
    upper_bounds = [
        min_offset + (max_offset - min_offset) * i // n_parts
        for i in range(1, n_parts + 1)
    ]
    offset = col("msg_offset")
    remaining_dfs = [
        archive_df.filter((offset > start) & (offset <= end))
        for start, end in pairwise(upper_bounds)
    ]
    return [archive_df.filter(offset <= upper_bounds[0]), *remaining_dfs]


def split_after(archive_df: DataFrame, n_messages: int) -> tuple[DataFrame, DataFrame]:
    """Split the archive into the first `n_messages` by offset and the remaining messages."""
    with scratch_scope():
        numbered_df = number_rows(
            archive_df.select("msg_offset"), ["msg_offset"], "place"
        )
        boundary_row = numbered_df.filter(col("place") == n_messages).first()
    if boundary_row is None:
        return archive_df, archive_df.limit(0)
    is_before_boundary = col("msg_offset") < boundary_row["msg_offset"]
    return archive_df.filter(is_before_boundary), archive_df.filter(~is_before_boundary)


def replay(
    archive_df: DataFrame, topic: FileTopic, job: StreamJob, n_runs: int = 2
) -> None:
    """Replay the archive in offset order in `n_runs` parts, restarting the job between parts."""
    for part_df in split_by_offset_range(archive_df, n_runs):
        topic.deliver(part_df)
        job.drain()


def drain_without_commit(job: StreamJob) -> None:
    """Simulate a failure after the job's next micro-batch is written but before it is committed."""
    failure_message = "stopped on purpose before the commit"

    def write_then_fail(batch_df: DataFrame, batch_label: str) -> None:
        job.write_batch(batch_df, batch_label)
        raise RuntimeError(failure_message)

    try:
        replace(job, write_batch=write_then_fail).drain()
    except StreamingQueryException as error:
        if failure_message not in str(error):
            raise
