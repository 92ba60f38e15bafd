"""Projection and filter helpers that preserve column pruning and predicate pushdown."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select the columns in `keep` (all by default) that are not in `drop`, then apply `rename`."""
    selected_cols = [
        name for name in (df.columns if keep is None else keep) if name not in drop
    ]
    return df.select(*selected_cols).withColumnsRenamed(dict(rename or {}))


def conform_schema(
    df: DataFrame, schema: StructType, also: Sequence[str] = ()
) -> DataFrame:
    """Reorder and cast columns to `schema`, filling missing ones with null, then append `also`."""
    dtypes = dict(df.dtypes)

    def conform_field(field: StructField) -> Column | str:
        if dtypes.get(field.name) == field.dataType.simpleString():
            return field.name
        source = col(field.name) if field.name in dtypes else lit(None)
        return source.cast(field.dataType).alias(field.name)

    extra_cols = (name for name in also if name not in schema.names)
    return df.select(*map(conform_field, schema), *extra_cols)


def filter_equals(df: DataFrame, /, **values: object) -> DataFrame:
    """Keep the rows where every named column equals the given value; `None` matches null."""
    for name, value in values.items():
        df = df.where(isnull(name) if value is None else col(name) == lit(value))
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching them by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from tuples as a local relation, which needs no tasks to read."""
    records = [dict(zip(schema.names, row)) for row in rows]
    if not records:
        return conform_schema(spark.range(0).drop("id"), schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
