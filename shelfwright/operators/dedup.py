"""Deduplication by key.

Rows are selected by aggregation, so each task pre-aggregates before the shuffle and even a heavily
skewed key shuffles only one row per task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, min_by, struct

from shelfwright.operators.joins import lookup
from shelfwright.schemas import PRODUCT_COL, REVIEW_COL
from shelfwright.scratch import materialize


def deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key, ordered by `order_by` with all other columns as tiebreakers.

    The result is deterministic regardless of row order or partitioning. If `count_as` is set, add
    a column of that name with the number of input rows per key.
    """
    tiebreakers = [name for name in rows.columns if name not in (*keys, *order_by)]
    count_cols = [count_as] if count_as else []
    grouped = rows.groupBy(*keys).agg(
        F.min(struct(*order_by, *tiebreakers)).alias("_first"),
        *(count("*").alias(name) for name in count_cols),
    )
    return grouped.select(
        *(c if c in keys else f"_first.{c}" for c in rows.columns), *count_cols
    )


def filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicated non-null key. Detection scans only the key column."""
    duplicate_keys = rows.groupBy(key).count().filter("count > 1").select(key)
    return lookup(rows, materialize(duplicate_keys, "repeated-keys"), key, "semi")


def latest_row(rows: DataFrame, key: str, sequence: str) -> DataFrame:
    """Return the row with the highest `sequence` for each key, preserving its nulls."""
    values = struct(*(name for name in rows.columns if name != key))
    return (
        rows.groupBy(key)
        .agg(max_by(values, sequence).alias("_last"))
        .select(key, "_last.*")
    )


def latest_values(
    rows: DataFrame,
    key: str,
    sequence: str,
    aggregates: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Return each column's latest non-null value per key, ordered by `sequence`.

    This is equivalent to applying partial updates in order. Columns listed in `aggregates`, such
    as counters, use the given aggregate function instead.
    """

    def latest_non_null(name: str) -> Column:
        return expr(f"max_by(`{name}`, if(`{name}` IS NULL, NULL, `{sequence}`))")

    overrides = aggregates or {}
    agg_exprs = (
        overrides.get(c, latest_non_null)(c).alias(c) for c in rows.columns if c != key
    )
    return rows.groupBy(key).agg(*agg_exprs)


def deduplicate_products(listings: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per product, taking `columns` from its listing with the lowest review id."""
    projected = listings.select(PRODUCT_COL, REVIEW_COL, struct(*columns).alias("_row"))
    deduplicated = projected.groupBy(PRODUCT_COL).agg(
        min_by("_row", REVIEW_COL).alias("_row")
    )
    return deduplicated.select(PRODUCT_COL, "_row.*")
