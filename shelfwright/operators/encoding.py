"""Encode string ids as dense integers, ordered by descending frequency and then by code point.

This matches MLlib's `StringIndexer`, which holds every label in a single process. Here the
dictionaries are stored as a table of (`id_column`, `raw_id`, `id_index`) and applied with joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from shelfwright.operators.joins import lookup_columns
from shelfwright.operators.ordering import number_rows
from shelfwright.schemas import DICTIONARY_SCHEMA, RAW_ID_COLUMNS, indexed
from shelfwright.scratch import materialize

ENTRY_KEY = ["id_column", "raw_id"]


def unpivot_ids(df: DataFrame, columns: Sequence[str] = RAW_ID_COLUMNS) -> DataFrame:
    """Return one (`id_column`, `raw_id`) row for every non-null id in `df`."""
    return df.unpivot([], list(columns), *ENTRY_KEY).filter(isnotnull("raw_id"))


def index_values(
    encoded: DataFrame, columns: Sequence[str] = RAW_ID_COLUMNS
) -> DataFrame:
    """Return one (`id_column`, `id_index`) row for every non-null index in `encoded`."""
    indexes = encoded.select(*(col(indexed(name)).alias(name) for name in columns))
    return unpivot_ids(indexes, columns).toDF("id_column", "id_index")


def _id_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return unpivot_ids(df, columns).groupBy(*ENTRY_KEY).agg(count("*").alias("n_rows"))


def _index_by_frequency(counts: DataFrame) -> DataFrame:
    return number_rows(
        counts, [desc("n_rows"), "raw_id"], "id_index", group=["id_column"]
    )


def fit_dictionaries(
    df: DataFrame, columns: Sequence[str] = RAW_ID_COLUMNS
) -> DataFrame:
    """Build dictionaries that index each column's ids from 0, with each id's count as `n_rows`."""
    return _index_by_frequency(_id_counts(df, columns))


def build_new_entries(
    df: DataFrame,
    dictionaries: DataFrame,
    in_use: DataFrame | None = None,
    columns: Sequence[str] = RAW_ID_COLUMNS,
) -> DataFrame:
    """Build entries for unseen ids in `df`, starting after each dictionary's maximum index.

    Indexes in the encoded rows `in_use` are also reserved, even if no dictionary contains them.
    """
    reserved = dictionaries.select("id_column", "id_index")
    if in_use is not None:
        reserved = reserved.union(index_values(in_use, columns))
    max_indexes = reserved.agg(
        *(F.max(when(col("id_column") == name, col("id_index"))) for name in columns)
    ).first()
    offsets = [0 if index is None else index + 1 for index in max_indexes]
    offset = map_from_arrays(lit(list(columns)), lit(offsets))[col("id_column")]
    unseen = _id_counts(df, columns).join(dictionaries, ENTRY_KEY, "left_anti")
    return _index_by_frequency(unseen).select(
        *ENTRY_KEY, (col("id_index") + offset).alias("id_index")
    )


def as_dictionaries(table: DataFrame, id_column: str) -> DataFrame:
    """Convert a table of one raw id column and its index to the standard dictionary schema."""
    entries = table.select(lit(id_column), id_column, indexed(id_column))
    return entries.toDF(*DICTIONARY_SCHEMA.names)


def _dictionary(dictionaries: DataFrame, id_column: str) -> DataFrame:
    entries = dictionaries.filter(col("id_column") == id_column)
    return entries.select("raw_id", "id_index").toDF(id_column, indexed(id_column))


def encode_ids(
    df: DataFrame,
    dictionaries: DataFrame,
    columns: Sequence[str] = RAW_ID_COLUMNS,
    strict: bool = False,
    unique: Sequence[str] = (),
) -> DataFrame:
    """Add each id's index. Unseen ids map to null, or fail the job if `strict` is set.

    Hot key detection is skipped for the columns listed in `unique`.
    """
    lookup_tables = {name: _dictionary(dictionaries, name) for name in columns}
    encoded = lookup_columns(df, lookup_tables, unique=unique)
    if not strict:
        return encoded
    is_unseen = {name: isnotnull(name) & isnull(indexed(name)) for name in columns}
    errors = (when(is_unseen[c], concat(lit(f"unseen {c}: "), c)) for c in columns)
    first_error = coalesce(*errors)
    # Assert in a filter so that column pruning cannot remove the check.
    return encoded.filter(isnull(assert_true(isnull(first_error), first_error)))


def decode_ids(
    df: DataFrame, dictionaries: DataFrame, columns: Sequence[str] = RAW_ID_COLUMNS
) -> DataFrame:
    """Add the raw id for each index, or null if the index is not in the dictionary."""
    return lookup_columns(
        df, {indexed(name): _dictionary(dictionaries, name) for name in columns}
    )


def remap_ids(
    df: DataFrame,
    old: DataFrame,
    new: DataFrame,
    columns: Sequence[str] = RAW_ID_COLUMNS,
) -> DataFrame:
    """Replace `old` indexes with `new` ones, or null if either dictionary is missing the id."""
    mappings = old.select(*ENTRY_KEY, "id_index").join(
        new.selectExpr(*ENTRY_KEY, "id_index AS target"), ENTRY_KEY
    )
    mappings = materialize(mappings.drop("raw_id"), "id-moves")

    def get_mapping(name: str) -> DataFrame:
        mapping = mappings.filter(col("id_column") == name).select("id_index", "target")
        return mapping.toDF(indexed(name), f"_new_{name}")

    joined = lookup_columns(df, {indexed(name): get_mapping(name) for name in columns})
    remapped = joined.withColumns(
        {indexed(name): col(f"_new_{name}") for name in columns}
    )
    return remapped.select(*df.columns)
