"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfwright.filesystem import FilePath

_scoped_paths: ContextVar[list[FilePath] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwright-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    path = (
        f"{get_scratch_root(spark).rstrip('/')}/shelfwright/{prefix}-{uuid.uuid4().hex}"
    )
    tracked_paths = _scoped_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(FilePath(spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch directories created inside the block and delete them on exit.

    Use this when the results are written elsewhere before the block exits. Directories created
    outside a scope are retained, since the DataFrames that a job returns may still read them.
    """
    tracked_paths: list[FilePath] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            path.remove()


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write `rows` to a scratch table and read it back to avoid recomputation.

    Besides truncating the lineage, Parquet enables column pruning in downstream steps
    and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the block exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
