"""Rankings and running aggregates that never shuffle a whole table or group into one task.

A window over a large group runs in a single task. These operators instead range-partition the rows
into blocks, compute within each block, and combine the result with those of the preceding blocks.
"""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import LongType

from shelfwright.operators.projection import create_literal_df
from shelfwright.schemas import record
from shelfwright.scratch import materialize

Order = Sequence[Column | str]

# Maximum number of (group, block) counts that `number_rows` holds in driver memory.
MAX_SPANS = 1_000_000


def rank_top_k(
    df: DataFrame, order: Order, k: int, group: Sequence[str] = ()
) -> DataFrame:
    """Return the top `k` rows, overall or per group, with a 1-based `position`.

    In both cases Spark keeps only `k` rows per task and group before the shuffle.
    """
    if not group:
        df = df.orderBy(*order).limit(k)
    position = row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)


def number_rows(
    df: DataFrame,
    order: Order,
    output_col: str,
    group: Sequence[str] = (),
    start: int = 0,
) -> DataFrame:
    """Add consecutive row numbers in a total order, overall or for a small number of groups."""
    keys = [*group, "_block"]
    sorted_df = _range_partition(df, group, order).sortWithinPartitions(*group, *order)
    # These ids are consecutive within a block. Materializing pins them and the sampled boundaries.
    blocks = materialize(
        sorted_df.withColumn("_place", monotonically_increasing_id()), "sorted"
    )
    stats = (
        blocks.groupBy(*keys)
        .agg(F.min("_place"), F.count("*"))
        .limit(MAX_SPANS + 1)
        .collect()
    )
    if len(stats) > MAX_SPANS:
        raise ValueError(
            f"cannot number rows in more than {MAX_SPANS} groups and blocks"
        )

    offsets, group_counts = [], Counter()
    for *group_key, block, first_id, count in sorted(
        stats, key=lambda row: row["_block"]
    ):
        offsets.append(
            (*group_key, block, start + group_counts[tuple(group_key)] - first_id)
        )
        group_counts[tuple(group_key)] += count
    schema = record(*(blocks.schema[key] for key in keys), _shift=LongType())
    joined = _join_block_values(
        blocks, create_literal_df(df.sparkSession, offsets, schema), keys
    )
    return joined.select(*df.columns, (col("_place") + col("_shift")).alias(output_col))


def running_totals(
    df: DataFrame, order: Order, count_cols: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """For each `c` in `count_cols`, add `c_so_far` (inclusive running sum) and `c_in_all` (total)."""
    blocks, window = _with_cross_block_aggregates(df, group, order, count_cols, F.sum)
    cumulative = window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = []
    for name in count_cols:
        earlier, later = (
            coalesce(f"_{side}_{name}", lit(0)) for side in ("earlier", "later")
        )
        totals.append((earlier + F.sum(name).over(cumulative)).alias(f"{name}_so_far"))
        totals.append(
            (earlier + F.sum(name).over(window) + later).alias(f"{name}_in_all")
        )
    return blocks.select(*df.columns, *totals)


def preceding_max(
    df: DataFrame,
    order: Order,
    value_col: str,
    output_col: str,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum of `value_col` over the group's preceding rows, or null for its first row.

    For a struct whose first field is the ordering column, this is equivalent to `lag`.
    """
    blocks, window = _with_cross_block_aggregates(df, group, order, [value_col], F.max)
    preceding = window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    max_value = greatest(f"_earlier_{value_col}", F.max(value_col).over(preceding))
    return blocks.select(*df.columns, max_value.alias(output_col))


def _range_partition(df: DataFrame, group: Sequence[str], order: Order) -> DataFrame:
    return df.repartitionByRange(*group, *order).withColumn(
        "_block", spark_partition_id()
    )


def _with_cross_block_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Order,
    value_cols: Sequence[str],
    agg_func: Callable[[str], Column],
) -> tuple[DataFrame, WindowSpec]:
    """Return `df` with aggregates over each group's earlier and later blocks, and a block window.

    Only one group can cross each block boundary, so at most two rows per block are broadcast.
    """
    keys = [*group, "_block"]
    blocks = materialize(_range_partition(df, group, order), "blocks")
    partials = blocks.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name in value_cols)
    )
    aggs = {}
    for side, direction in (("earlier", asc), ("later", desc)):
        frame = Window.partitionBy(*group).orderBy(direction("_block"))
        frame = frame.rowsBetween(Window.unboundedPreceding, -1)
        aggs |= {f"_{side}_{name}": agg_func(name).over(frame) for name in value_cols}
    cross_block = (
        partials.withColumns(aggs)
        .drop(*value_cols)
        .dropna(how="all", subset=list(aggs))
    )
    return _join_block_values(blocks, cross_block, keys), Window.partitionBy(*keys)


def _join_block_values(
    blocks: DataFrame, block_values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join a table with a few rows per block, using null-safe equality on `keys`."""
    join_key = struct(*keys)
    lookup_df = block_values.withColumn("_span", join_key).drop(*keys)
    return blocks.join(broadcast(lookup_df), join_key == col("_span"), "left")
