"""Job entry points: functions of (spark, data_dir) that run on a directory of input tables.

Inputs are never modified: a job writes any output to a new directory under
`spark.checkpoint.dir` and reads its result back from there. A module `x` has a companion `x_sql`
with independent DuckDB reference queries that the tests compare results against.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwright.queries import (
    audits,
    catalogue,
    dashboards,
    indexing,
    loading,
    messaging,
    pricing,
    similarity,
    steps,
)

MODULES = (
    loading,
    audits,
    messaging,
    indexing,
    pricing,
    similarity,
    catalogue,
    dashboards,
    steps,
)


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
