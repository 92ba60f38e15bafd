"""Compare each query's result against its reference SQL, where one is defined."""

import pytest
from pyspark.sql import DataFrameWriter

from shelfwright.queries import get_queries_by_name
from tests.support import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

QUERIES = get_queries_by_name()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


def check(spark, name: str, data_dir: str):
    query = QUERIES[name]
    result_df = query(spark, data_dir)
    assert_same_table(result_df.toArrow(), run_sql(get_reference_sql(query), data_dir))
    return result_df


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables_without_slow_operators(
    spark, sample_tables, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(get_physical_plan(check(spark, name, sample_tables)))
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert not any(slow_operator in plan for plan in plans)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_input_plan(
    spark, awkward_tables, as_if_large, name
):
    check(spark, name, awkward_tables)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_tables, name):
    check(spark, name, empty_tables)
