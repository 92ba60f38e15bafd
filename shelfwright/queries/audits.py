"""Data quality audits to run on an export before loading it."""

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans import export_audits
from shelfwright.queries.workspace import Workspace


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each export column: counts, maximum length and inferred type."""
    return export_audits.profile_columns(Workspace(spark, data_dir).export)


def number_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often numeric values fail to parse or may be parsed incorrectly."""
    return export_audits.audit_number_parsing(Workspace(spark, data_dir).export)


def duplicate_review_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews with conflicting duplicates, where deduplication would lose information."""
    return export_audits.find_review_conflicts(Workspace(spark, data_dir).export)


def approx_distinct_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct product, user and review counts, per department and overall."""
    return export_audits.estimate_distinct_ids(Workspace(spark, data_dir).export)


def heavy_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that occur in at least 1% of export rows and would cause skew as shard keys."""
    return export_audits.heavy_ids(Workspace(spark, data_dir).export)


def id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the index a full load would assign to each id, and which id currently holds it."""
    workspace = Workspace(spark, data_dir)
    return export_audits.id_drift(workspace.export, workspace.dictionaries)


def export_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the export against the collection: reviews added, removed or with numeric changes."""
    workspace = Workspace(spark, data_dir)
    return export_audits.change_report(
        workspace.export, workspace.listings, workspace.dictionaries
    )
