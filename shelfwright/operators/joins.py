"""Skew-resistant joins for data in which one key holds a large share of the rows."""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, IntegerType, LongType

from shelfwright.operators.projection import create_literal_df
from shelfwright.operators.sizing import fits_broadcast
from shelfwright.schemas import record
from shelfwright.scratch import materialize

# Keys with more rows than this are salted. MAX_SALTS exceeds any cluster's parallelism.
ROWS_PER_SALT = 25_000
MAX_SALTS = 65_536
# Salt at most this many keys, largest first. Adaptive query execution handles the remaining skew.
MAX_SALTED_KEYS = 10_000

TILE_COLUMNS = ("_left_tile", "_right_tile")
TILE_SIZE = 2048


def lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table of any size that has one row per join key.

    Spark broadcasts the lookup table if it is small enough. Otherwise the keys of `df` are counted
    first, and each hot key, including null, is salted in proportion to its row count.
    """
    return lookup_columns(df, {key: lookup_df}, how)


def lookup_columns(
    df: DataFrame,
    lookup_tables: Mapping[str, DataFrame],
    how: str = "left",
    unique: Collection[str] = (),
) -> DataFrame:
    """Apply `lookup` to several columns of `df`, without recomputing joins to count their keys.

    Columns listed in `unique` cannot have hot keys, so they skip skew detection.
    """
    joined = df
    for key, lookup_df in lookup_tables.items():
        salt_counts = (
            None
            if key in unique or fits_broadcast(lookup_df)
            else _salt_counts(df, key)
        )
        if salt_counts is None:
            joined = joined.join(lookup_df, key, how)
        else:
            joined = _salted_join(joined, lookup_df, key, salt_counts, how)
    return joined


def row_salt(df: DataFrame, n_salts: Column | int) -> Column:
    """Return a per-row salt in [0, `n_salts`) that is deterministic across task retries.

    A random salt would drop or duplicate rows on a retry. The input partition id is hashed along
    with the row so that identical rows in different partitions are spread out too.
    """
    atomic_columns = (
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    return pmod(F.hash(spark_partition_id(), *atomic_columns), n_salts)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_counts: DataFrame, how: str
) -> DataFrame:
    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(
            broadcast(salt_counts), xxhash64(key) == col("_key_hash"), "left"
        )
        return joined.select(*side.columns, salt.alias("_salt"))

    n_salts = coalesce("_n_salts", lit(1))
    salted_df = add_salt(df, when(n_salts > 1, row_salt(df, n_salts)).otherwise(0))
    # Align the join key types, because equal numbers of different widths hash differently.
    aligned_df = lookup_df.withColumn(key, col(key).try_cast(dict(df.dtypes)[key]))
    replicated_df = add_salt(aligned_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _salt_counts(df: DataFrame, key: str) -> DataFrame | None:
    """Return the number of salts for each hot key's hash, or None if there are no hot keys."""
    counts = df.groupBy(xxhash64(key)).count().filter(col("count") > ROWS_PER_SALT)
    hot_keys = counts.orderBy(desc("count")).limit(MAX_SALTED_KEYS).collect()
    if not hot_keys:
        return None
    rows = [
        (key_hash, min(math.ceil(n / ROWS_PER_SALT), MAX_SALTS))
        for key_hash, n in hot_keys
    ]
    schema = record(_key_hash=LongType(), _n_salts=IntegerType())
    return create_literal_df(df.sparkSession, rows, schema)


def tile_groups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    id_cols: tuple[str, str],
    sizes: tuple[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Split both sides into tiles, keyed by `key` and `TILE_COLUMNS`, of up to about `sizes` rows.

    When a key has too many rows on one side, they are bucketed by a hash of that side's column in
    `id_cols`, and each bucket is replicated for every bucket of the other side. Each left-right
    pair with the same key therefore shares exactly one tile. Rows with a null key never match and
    are dropped. Both sides are evaluated more than once.
    """
    left, right = (side.filter(isnotnull(key)) for side in (left, right))
    tagged_keys = left.select(key, lit(0).alias("_side")).union(
        right.select(key, lit(1))
    )
    n_buckets = (
        ceil(count_if(col("_side") == i) / size) for i, size in enumerate(sizes)
    )
    bucket_counts = tagged_keys.groupBy(key).agg(array(*n_buckets).alias("_slices"))
    hot_keys = materialize(
        bucket_counts.filter(array_max("_slices") > 1), "crowded-keys"
    )
    if hot_keys.isEmpty():
        single_tile = {name: lit(0) for name in TILE_COLUMNS}
        return left.withColumns(single_tile), right.withColumns(single_tile)

    def assign_tiles(df: DataFrame, side: int) -> DataFrame:
        n_own, n_other = (greatest(col("_slices")[i], lit(1)) for i in (side, 1 - side))
        return lookup(df, hot_keys, key).select(
            *df.columns,
            pmod(xxhash64(key, id_cols[side]), n_own).alias(TILE_COLUMNS[side]),
            explode(sequence(lit(0), n_other - 1)).alias(TILE_COLUMNS[1 - side]),
        )

    return assign_tiles(left, 0), assign_tiles(right, 1)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, id_cols: tuple[str, str]
) -> DataFrame:
    """Run a many-to-many inner join in tiles of up to about `TILE_SIZE` rows per side."""
    left, right = tile_groups(left, right, key, id_cols, (TILE_SIZE, TILE_SIZE))
    # Force a sort-merge join: size estimates ignore replication and could trigger a broadcast.
    return left.join(right.hint("merge"), [key, *TILE_COLUMNS]).drop(*TILE_COLUMNS)
