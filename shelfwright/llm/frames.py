"""DataFrame helpers shared by the corpus operators."""

import math
import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, lit, pmod, transform, xxhash64

from shelfwright.operators.sizing import repartition_for_parallelism


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, partitioned across cores even if it is a single file."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents"), "doc_id"
    )


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a public vocabulary file. `directory` defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def row_key() -> Column:
    """Hash `doc_id` and `text` to distinguish documents even with null or duplicate ids."""
    return xxhash64("doc_id", "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    temp_col = unique_column_name(df, "result")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`; false if null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample up to `size` rows with the lowest `doc_id` hashes, independent of partitioning.

    A prefilter keeps only slightly more than `size` rows so that the final sort stays small.
    """
    sample_hash = pmod(xxhash64(lit("sample"), "doc_id"), lit(2**53))
    fraction = (size + 6 * math.sqrt(size) + 20) / max(df.count(), 1)
    return (
        df.filter(sample_hash < fraction * 2**53)
        .orderBy(sample_hash, *df.columns)
        .limit(size)
    )
