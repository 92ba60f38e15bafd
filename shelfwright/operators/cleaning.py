"""Parse, filter and deduplicate a raw export into one typed, complete row per review."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, isnull, when

from shelfwright.functions.compare import matching_condition_names
from shelfwright.functions.parsing import parse_number, split_category
from shelfwright.operators.dedup import deduplicate_by_key
from shelfwright.schemas import NUMERIC_COLUMNS, REQUIRED_COLUMNS


def parse_fields(raw_df: DataFrame) -> DataFrame:
    """Parse numeric columns and replace `category` with `category_list`, keeping every row."""
    parsed_columns = {name: parse_number(name) for name in NUMERIC_COLUMNS}
    parsed_columns["category_list"] = split_category("category")
    return raw_df.withColumns(parsed_columns).drop("category")


def _is_missing() -> dict[str, Column]:
    return {
        c: isnull(parse_number(c) if c in NUMERIC_COLUMNS else c)
        for c in REQUIRED_COLUMNS
    }


def missing_columns() -> Column:
    """List a raw row's null or unparseable required columns. Empty text counts as present."""
    return matching_condition_names(_is_missing())


def is_complete() -> Column:
    """Return a predicate matching raw rows with no missing required columns."""
    return ~reduce(or_, _is_missing().values())


def drop_incomplete(raw_df: DataFrame) -> DataFrame:
    """Drop incomplete rows and the link columns, leaving the values unparsed."""
    return raw_df.select(*REQUIRED_COLUMNS).filter(is_complete())


def clean_export(raw_df: DataFrame) -> DataFrame:
    """Return one typed row per review, keeping the complete row whose raw values sort first."""
    return parse_fields(deduplicate_by_key(drop_incomplete(raw_df), ["review_id"]))


def stage_counts(raw_df: DataFrame) -> DataFrame:
    """Count raw rows, complete rows and distinct complete reviews in a single pass."""
    flagged = raw_df.select(when(is_complete(), col("review_id")).alias("review_id"))
    return flagged.agg(
        count("*").alias("n_raw"),
        count("review_id").alias("n_complete"),
        count_distinct("review_id").alias("n_unique"),
    )
