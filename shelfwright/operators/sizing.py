"""Tuning decisions based on optimizer size estimates. None of these helpers triggers a Spark job."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

# Below this size, the shuffle overhead outweighs the gain from extra parallelism.
MIN_SPREAD_BYTES = 2**20
# With this much input per core, the files hold enough row groups to keep the cores busy.
MAX_SPREAD_BYTES_PER_CORE = 2**26
# Spark's default estimate for a source of unknown size exceeds this value.
_UNKNOWN_BYTES = 2**56
# Rows take several times their stored size in memory. A task can sort this much without spilling.
PARTITION_BYTES = 2**23
MAX_PARTITIONS = 2**15
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`. For a scan, it is based on file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables of `rows`, excluding those of unknown size."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether `rows` are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


@contextmanager
def shuffles_sized_for(rows: DataFrame, multiple_of: int = 1) -> Iterator[int]:
    """Temporarily configure enough initial shuffle partitions to sort `rows` in memory.

    Yields the partition count. Adaptive query execution still coalesces small partitions. If
    coalescing is disabled, the session keeps its configured partition count.
    """
    spark = rows.sparkSession
    current = spark._jconf.numShufflePartitions()
    original_conf = spark.conf.get(_INITIAL_PARTITIONS, None)
    required = max(current, min(input_bytes(rows) / PARTITION_BYTES, MAX_PARTITIONS))
    target = math.ceil(required / multiple_of) * multiple_of
    if target == current:
        yield current
        return
    spark.conf.set(_INITIAL_PARTITIONS, target)
    try:
        yield spark._jconf.numShufflePartitions()
    finally:
        if original_conf is None:
            spark.conf.unset(_INITIAL_PARTITIONS)
        else:
            spark.conf.set(_INITIAL_PARTITIONS, original_conf)


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition input with few files by `keys` (or all columns) before expensive per-row work.

    A Parquet row group cannot be split, so a mid-sized table in one file would use only one core.
    Large tables and streaming DataFrames are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_mid_sized = (
        MIN_SPREAD_BYTES < estimated_bytes(rows) < cores * MAX_SPREAD_BYTES_PER_CORE
    )
    if is_mid_sized and 0 < len(rows.inputFiles()) <= cores // 2:
        return rows.repartition(cores, *(keys or rows.columns))
    return rows
