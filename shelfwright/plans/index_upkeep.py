"""Maintenance jobs that keep the search index in sync with the collection and the price model."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_and,
    bool_or,
    col,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfwright.functions.compare import matching_condition_names
from shelfwright.operators.encoding import index_values, remap_ids
from shelfwright.operators.forest import PriceForest
from shelfwright.operators.projection import union_all
from shelfwright.schemas import DICTIONARY_SCHEMA, DOCUMENT_COLUMNS, REVIEW_COL
from shelfwright.sources.shards import KeyedTable
from shelfwright.sources.tables import DocumentStore

log = logging.getLogger(__name__)


class PurgeResult(NamedTuple):
    """The result of purging one index. `error` is None on success."""

    index_name: str
    n_deleted: int
    error: str | None = None


def purge_indexes(indexes: Mapping[str, DocumentStore]) -> list[PurgeResult]:
    """Delete all documents from each index without dropping it. If one fails, continue with the rest."""
    results = []
    for name, index in indexes.items():
        try:
            n_documents = index.read().count()
            index.delete_where(lit(True))
        except (PySparkException, Py4JJavaError, OSError, ValueError) as error:
            log.error("could not purge %s: %s", name, error)
            results.append(PurgeResult(name, 0, str(error)))
        else:
            log.info("purged %d documents from %s", n_documents, name)
            results.append(PurgeResult(name, n_documents))
    return results


def backfill(index: DocumentStore, listings: DataFrame, forest: PriceForest) -> None:
    """Score and insert listings missing from the index, leaving existing documents unchanged."""
    index.upsert(forest.score(listings.join(index.read(), REVIEW_COL, "left_anti")))


def rescore(index: DocumentStore, forest: PriceForest) -> None:
    """Recompute each document's optimized price from its own fields, writing only keys and prices."""
    index.upsert(forest.score(index.read()).select(REVIEW_COL, "optimized_price"))


def remap_index_ids(
    index: KeyedTable, old_dictionaries: DataFrame, new_dictionaries: DataFrame
) -> None:
    """Remap the index's encoded ids to the new dictionaries fitted by a full load.

    Unlike a purge, this keeps documents searchable until the consumer has caught up. Reviews
    missing from the new load are dropped. The write is labelled with a digest of the new
    dictionaries for idempotency, so an index that has already been remapped is skipped.
    """
    digest = new_dictionaries.agg(bit_xor(xxhash64(*DICTIONARY_SCHEMA.names))).first()[
        0
    ]
    label = f"dictionaries.{digest}"
    if not index.has_label(label):
        index.replace(
            remap_ids(index.read(), old_dictionaries, new_dictionaries).filter(
                isnotnull(REVIEW_COL)
            ),
            label,
        )


def dictionary_coverage(dictionaries: DataFrame, *encoded_dfs: DataFrame) -> DataFrame:
    """Count dictionary entries, unused entries and referenced indexes with no entry, per id column."""
    referenced = union_all(map(index_values, encoded_dfs)).withColumn(
        "is_entry", lit(False)
    )
    entries = dictionaries.select("id_column", "id_index", lit(True).alias("is_entry"))
    indexes = (
        referenced.union(entries)
        .groupBy("id_column", "id_index")
        .agg(
            bool_or("is_entry").alias("is_known"),
            bool_and("is_entry").alias("is_unused"),
        )
    )
    return indexes.groupBy("id_column").agg(
        count_if("is_known").alias("n_entries"),
        count_if("is_unused").alias("n_unused"),
        count_if(~col("is_known")).alias("n_unknown"),
    )


def classify_upserts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return `after` with an `action` column: inserted, updated or unchanged relative to `before`."""
    previous = before.select(REVIEW_COL, struct(*after.columns).alias("_old"))
    action = (
        when(isnull("_old"), "inserted")
        .when(col("_old") == struct(*after.columns), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, REVIEW_COL, "left").select(
        *after.columns, action.alias("action")
    )


def reconcile(listings: DataFrame, documents: DataFrame) -> DataFrame:
    """Return reviews whose index document is missing, orphaned, stale or unscored."""
    compare_cols = sorted(name for name in DOCUMENT_COLUMNS if name != REVIEW_COL)
    stored = listings.select(REVIEW_COL, struct(*compare_cols).alias("stored"))
    indexed = documents.select(
        REVIEW_COL, struct(*compare_cols).alias("indexed"), "optimized_price"
    )
    is_stale = col("stored") != col("indexed")
    status = (
        when(isnull("indexed"), "missing")
        .when(isnull("stored"), "orphan")
        .when(is_stale, "stale")
        .when(isnull("optimized_price"), "unscored")
    )
    diff_conditions = {
        name: ~equal_null(f"stored.{name}", f"indexed.{name}") for name in compare_cols
    }
    reviews = stored.join(indexed, REVIEW_COL, "full").select(
        REVIEW_COL,
        status.alias("status"),
        when(is_stale, matching_condition_names(diff_conditions))
        .otherwise(array())
        .alias("differing_columns"),
    )
    return reviews.filter(isnotnull("status"))
