"""Tests that skew-resistant operators match the equivalent plain joins and window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, row_number, spark_partition_id, struct

from shelfwright.operators.dedup import deduplicate_by_key, latest_row, latest_values
from shelfwright.operators.joins import TILE_COLUMNS, lookup, tile_groups, tiled_join
from shelfwright.operators.ordering import (
    number_rows,
    preceding_max,
    rank_top_k,
    running_totals,
)
from tests.samples import table
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where about half the rows have key 1 and many have a null key."""
    rng = random.Random(0)
    keys = (rng.choice([1, 1, 1, None, 2, rng.randrange(3, 40)]) for _ in range(300))
    rows = [(n, key, rng.randrange(50)) for n, key in enumerate(keys)]
    return table(spark, rows, "id long, key long, value long")


@pytest.fixture
def names(spark):
    rows = [(key, f"name {key}") for key in (1, *range(3, 30))]
    return table(spark, rows, "key int, name string")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(skewed, names, as_if_large, how):
    result_df = lookup(skewed, names, "key", how)
    assert "_salt" in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.join(names, "key", how)
    )


def test_lookup_spreads_hot_keys_across_partitions(skewed, names, as_if_large):
    result_df = lookup(skewed, names, "key").withColumn("task", spark_partition_id())
    for key in (1, None):
        assert len({row.task for row in result_df.collect() if row.key == key}) > 1


def test_lookup_broadcasts_small_table_without_salting(skewed, names):
    plan = get_physical_plan(lookup(skewed, names, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_tiled_join_matches_plain_join(skewed, monkeypatch):
    monkeypatch.setattr("shelfwright.operators.joins.TILE_SIZE", 7)
    right_df = skewed.toDF("other_id", "key", "other_value").filter(
        "other_id < 40 OR key > 10"
    )
    result_df = tiled_join(skewed, right_df, "key", ("id", "other_id"))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.join(right_df, "key")
    )


def test_tiling_bounds_group_size(skewed):
    left_df, right_df = tile_groups(skewed, skewed, "key", ("id", "id"), (10, 50))
    for df, tile_size in ((left_df, 10), (right_df, 50)):
        assert (
            df.groupBy("key", *TILE_COLUMNS).count().agg(F.max("count")).first()[0]
            <= 2 * tile_size
        )


@pytest.mark.parametrize("group", [[], ["key"]])
def test_row_numbers_match_window_across_blocks(skewed, as_if_large, group):
    order_by = [desc("value"), "id"]
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy(group).orderBy(order_by))
    )
    assert collect_sorted_rows(
        number_rows(skewed, order_by, "n", group, start=1)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("group", [[], ["key"]])
def test_running_aggregates_match_window_across_blocks(skewed, as_if_large, group):
    window = Window.partitionBy(group)
    totals = F.sum("value").over(window.orderBy("id")), F.sum("value").over(window)
    result_df = running_totals(skewed, ["id"], ["value"], group)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.select("*", *totals)
    )

    pairs_df = skewed.withColumn("pair", struct("id", "value"))
    result_df = preceding_max(pairs_df, ["id"], "pair", "previous", group)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        pairs_df.select("*", lag("pair").over(window.orderBy("id")))
    )


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 2)
    global_df = rank_top_k(df, [desc("id")], 2)
    grouped_df = rank_top_k(df, [desc("id")], 1, group=["key"])
    assert "TakeOrderedAndProject" in get_physical_plan(global_df)
    assert "row_number(), 1, Partial" in get_physical_plan(grouped_df)
    assert collect_sorted_rows(global_df, "id", "position") == [(98, 2), (99, 1)]
    assert collect_sorted_rows(grouped_df, "id", "position") == [(98, 1), (99, 1)]


def test_deduplication_keeps_one_row_per_key(spark):
    rows = [(1, 2, None, "b"), (1, 1, "a", "c"), (1, 1, "a", "c"), (2, 5, None, None)]
    updates_df = table(spark, rows, "key int, sequence int, x string, y string")
    unique_row = (2, 5, None, None)
    assert collect_sorted_rows(latest_row(updates_df, "key", "sequence")) == [
        (1, 2, None, "b"),
        unique_row,
    ]
    assert collect_sorted_rows(latest_values(updates_df, "key", "sequence")) == [
        (1, 2, "a", "b"),
        unique_row,
    ]
    assert collect_sorted_rows(deduplicate_by_key(updates_df, ["key"])) == [
        (1, 1, "a", "c"),
        unique_row,
    ]
    deduplicated_df = deduplicate_by_key(updates_df, ["key"], ["y"], count_as="n")
    assert collect_sorted_rows(deduplicated_df) == [
        (1, 2, None, "b", 3),
        (*unique_row, 1),
    ]
