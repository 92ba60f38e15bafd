"""Bloom filter joins that avoid shuffling most documents when only a few have a match."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from shelfwright.operators.joins import lookup
from shelfwright.scratch import materialize

# The Bloom filter uses one 64-bit word per key, up to this limit (32 MiB). Additional keys raise
# the false positive rate, sending more rows to the join without affecting the result.
MAX_FILTER_WORDS = 2**22
BITS_PER_KEY = 4


def might_contain_key(keys: DataFrame) -> Column:
    """Build a Bloom filter predicate that tests whether the long column `key` is in `keys`.

    `keys` must be materialized. False positives are rare, and there are no false negatives.
    """
    keys = keys.select("key")
    n_words = min(max(keys.count(), 1), MAX_FILTER_WORDS)
    key_hash = xxhash64("key")
    one = lit(1).cast("long")
    word_index = (shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % n_words).cast("int")
    bits = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, bit) for bit in bits)
    )

    word_indices, masks = keys.groupBy(word_index).agg(bit_or(mask)).toArrow().columns
    words = np.zeros(n_words, np.int64)
    words[word_indices.to_numpy()] = masks.to_numpy()
    filter_table = pa.table({"words": pa.ListArray.from_arrays([0, n_words], words)})
    bloom_filter = materialize(
        keys.sparkSession.createDataFrame(filter_table), "bloom-filter"
    )
    return bitwise_not(bloom_filter.scalar()[word_index]).bitwiseAND(mask) == 0


def sparse_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, keys: DataFrame
) -> DataFrame:
    """Left join `df` to `lookup_df` on `key`, adding the lookup table's non-key columns.

    `lookup_df` must have one row per long `key`, and `keys` must be a materialized superset of
    those keys. Rows rejected by a Bloom filter built from `keys` bypass the join.
    """
    keyed = df.select(key.alias("key"), struct("*").alias("row"))
    might_match = might_contain_key(keys)
    joined = lookup(keyed.filter(might_match), lookup_df, "key")
    combined = joined.unionByName(keyed.filter(~might_match), allowMissingColumns=True)
    return combined.select("row.*", *lookup_df.drop("key").columns)
