"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every expression takes longer than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches repeat the same query plans, so keep their classes in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4096",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library defaults. No job requires these defaults.

    If `master` is omitted, the master passed to `spark-submit` is used.
    """
    builder = SparkSession.builder.appName("shelfwright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULTS, **(extra_conf or {})}).getOrCreate()
