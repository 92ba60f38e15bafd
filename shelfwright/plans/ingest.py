"""Full and incremental loads of a shop export into the collection."""

import logging
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    row_number,
    sha2,
    struct,
    when,
)

from shelfwright.operators.cleaning import is_complete, missing_columns, parse_fields
from shelfwright.operators.dedup import deduplicate_by_key, filter_duplicate_keys
from shelfwright.operators.encoding import (
    encode_ids,
    fit_dictionaries,
    build_new_entries,
)
from shelfwright.operators.joins import row_salt
from shelfwright.operators.sizing import fits_broadcast, shuffles_sized_for
from shelfwright.schemas import (
    DICTIONARY_SCHEMA,
    DOCUMENT_COLUMNS,
    EXPORT_COLUMNS,
    EXPORT_SCHEMA,
    RAW_ID_COLUMNS,
    REQUIRED_COLUMNS,
    REVIEW_COL,
    STORE_KEY,
)
from shelfwright.scratch import scratch_scope, materialize
from shelfwright.sources.exports import csv_scan
from shelfwright.sources.tables import DocumentStore, Table

log = logging.getLogger(__name__)

# Number of salt buckets for the first stage of ranking a review's duplicates.
DUPLICATE_SALTS = 4096


class LoadReport(NamedTuple):
    """Row counts for a load: raw, complete, and remaining after deduplication."""

    n_raw: int
    n_complete: int
    n_unique: int


def load_export(
    export: DataFrame, collection: DocumentStore, dictionaries: Table
) -> LoadReport:
    """Overwrite the collection with the cleaned export and rebuild the id dictionaries.

    The result depends only on the export's rows, so an interrupted load is safe to rerun.
    """
    with scratch_scope():
        reviews, report = _stage_reviews(export)
        entries = fit_dictionaries(reviews).select(*DICTIONARY_SCHEMA.names)
        dictionaries.replace(entries)
        collection.replace(_documents(reviews, dictionaries.read()))
    log.info("replaced the collection: %s", report)
    return report


def load_csv_export(
    folder: str,
    collection: DocumentStore,
    dictionaries: Table,
    multi_line: bool = False,
) -> LoadReport:
    """Run `load_export` on the CSV files in `folder`."""
    export = csv_scan(dictionaries.spark, folder, multi_line=multi_line)
    return load_export(export, collection, dictionaries)


def land_csv(
    folder: str, target: Table, infer_types: bool = False, multi_line: bool = False
) -> None:
    """Overwrite `target` with raw CSV records, using the all-string export schema or inferred types."""
    schema = None if infer_types else EXPORT_SCHEMA
    target.replace(csv_scan(target.spark, folder, schema, multi_line))


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and its record, null and multiline value counts."""

    def describe_column(name: str, dtype: str) -> Column:
        value = col(f"`{name.replace('`', '``')}`")
        return struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("inferred_type"),
            F.count("*").alias("n_records"),
            count_if(isnull(value)).alias("n_null"),
            count_if(value.cast("string").contains("\n")).alias("n_multiline"),
        )

    stats = df.agg(array(*starmap(describe_column, df.dtypes)).alias("columns"))
    return stats.select(inline("columns"))


def merge_export(
    export: DataFrame, collection: DocumentStore, dictionaries: Table
) -> tuple[LoadReport, DataFrame]:
    """Upsert the export's reviews and return the load report and their encoded ids.

    Encoded ids already in use are preserved. The dictionaries are extended first, so a rerun after
    an interruption finds its ids already assigned and writes the same documents.
    """
    reviews, report = _stage_reviews(export)
    with scratch_scope():
        dictionaries.append(
            build_new_entries(reviews, dictionaries.read(), in_use=collection.read())
        )
    updated_dictionaries = dictionaries.read()
    documents = _documents(reviews, updated_dictionaries)
    if collection.key == STORE_KEY:
        # Existing reviews keep their store key, even if another writer assigned it.
        stored_keys = collection.read().select(
            REVIEW_COL, col(STORE_KEY).alias("_stored_key")
        )
        documents = documents.join(stored_keys, REVIEW_COL, "left")
        documents = documents.withColumn(STORE_KEY, coalesce("_stored_key", STORE_KEY))
    collection.upsert(documents)
    log.info("merged into the collection: %s", report)
    return report, encode_ids(
        reviews.select("review_id"), updated_dictionaries, ["review_id"]
    ).select(REVIEW_COL)


def rejected_rows(export: DataFrame) -> DataFrame:
    """Return every export row that a load would reject, with its `reason` and `bad_columns`."""
    df = export.select(*EXPORT_COLUMNS)
    incomplete = df.filter(~is_complete()).withColumns(
        {"reason": lit("incomplete"), "bad_columns": missing_columns()}
    )

    def is_first(*partition_cols: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*partition_cols).orderBy(*EXPORT_COLUMNS)
            )
            == 1
        )

    # Rank duplicates in two stages to limit skew: within each salt bucket, then across the
    # buckets' first rows.
    candidates = filter_duplicate_keys(df, "review_id").filter(is_complete())
    salted = candidates.withColumn("_salt", row_salt(candidates, DUPLICATE_SALTS))
    bucket_ranked = salted.withColumn(
        "_salt", when(~is_first("review_id", "_salt"), col("_salt"))
    )
    ranked = bucket_ranked.withColumn(
        "_survives", isnull("_salt") & is_first("review_id", "_salt")
    )
    duplicates = ranked.filter(~col("_survives")).select(
        *EXPORT_COLUMNS, lit("duplicate"), array()
    )
    return incomplete.union(duplicates)


def _stage_reviews(export: DataFrame) -> tuple[DataFrame, LoadReport]:
    """Return the cleaned reviews and the load's row counts from a single pass over the export.

    Incomplete rows are nulled out instead of dropped, so they are counted as one extra group.
    Unlike accumulators, these counts stay exact when tasks are retried.
    """
    row_or_null = when(is_complete(), struct(*REQUIRED_COLUMNS))
    df = export.select(inline(array(row_or_null)))
    deduplicated = deduplicate_by_key(df, ["review_id"], count_as="n_copies")
    with shuffles_sized_for(export):
        staged = materialize(parse_fields(deduplicated), "reviews")
    has_review_id = isnotnull("review_id")
    counts = staged.agg(
        F.sum("n_copies"),
        F.sum(when(has_review_id, col("n_copies"))),
        F.count("review_id"),
    ).first()
    return staged.filter(has_review_id), LoadReport(*(count or 0 for count in counts))


def _documents(reviews: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Encode the reviews' ids and add a store key for collections that use one."""
    if fits_broadcast(dictionaries):
        encoded = encode_ids(reviews, dictionaries)
    else:
        # Run the three shuffle joins on the id columns only, so the text columns are shuffled once.
        encoded_ids = encode_ids(
            reviews.select(*RAW_ID_COLUMNS), dictionaries, unique=["review_id"]
        )
        encoded = reviews.join(encoded_ids, "review_id", "left")
    return encoded.select(*DOCUMENT_COLUMNS, sha2("review_id", 224).alias(STORE_KEY))
