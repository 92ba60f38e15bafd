"""Test helpers for comparing query results and inspecting physical plans."""

import importlib
import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "raw_listings",
    "listing_csv_lines",
    "stored_listings",
    "listing_messages",
    "search_index",
    "product_dictionary",
    "user_dictionary",
    "review_dictionary",
    "price_model",
    "similarity_requests",
)


def data_folder(name: str) -> str:
    """Return the path of a sample dataset under `TEST_DATA_DIR`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def get_reference_sql(query) -> str | None:
    """Return a query's reference SQL from its companion `_sql` module, or None if undefined."""
    sql_module = importlib.import_module(f"{query.__module__}_sql")
    return getattr(sql_module, f"{query.__name__.upper()}_SQL", None)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL against the Parquet tables in `data_dir` using in-process DuckDB."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order. Computed floats use a tolerance."""
    assert _typed_columns(actual) == _typed_columns(expected)
    assert actual.num_rows == expected.num_rows
    tolerances = [_tolerance(field) for field in actual.schema]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_agree, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=nulls_first)


def nulls_first(value):
    """Return a null-safe sort key for a scalar, list or tuple, ordering None first."""
    if isinstance(value, (list, tuple)):
        return True, [nulls_first(item) for item in value]
    return value is not None, value


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def _typed_columns(table: pa.Table) -> list[tuple[str, str]]:
    def get_type_name(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {get_type_name(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, get_type_name(field.type)) for field in table.schema]


def _tolerance(field: pa.Field) -> float:
    if field.type == pa.float64():
        return 1e-9
    return 2e-7 if field.name == "optimized_price" else 0.0


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns_by_tolerance = sorted(
        range(table.num_columns), key=lambda n: _tolerance(table.field(n))
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: nulls_first([row[n] for n in columns_by_tolerance])
    )


def _agree(found, wanted, tolerance: float) -> bool:
    if tolerance and found is not None and wanted is not None:
        return math.isclose(found, wanted, rel_tol=tolerance, abs_tol=1e-12)
    return found == wanted
