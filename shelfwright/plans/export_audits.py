"""Data quality reports for reviewing an export before it is loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    equal_null,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StringType

from shelfwright.functions.compare import fingerprint, matching_condition_names
from shelfwright.functions.parsing import CATEGORY_SEPARATOR, parse_number
from shelfwright.operators.cleaning import clean_export
from shelfwright.operators.dedup import filter_duplicate_keys
from shelfwright.operators.encoding import (
    ENTRY_KEY,
    decode_ids,
    fit_dictionaries,
    unpivot_ids,
)
from shelfwright.operators.projection import create_literal_df
from shelfwright.operators.sizing import repartition_for_parallelism
from shelfwright.schemas import (
    NUMERIC_COLUMNS,
    RAW_ID_COLUMNS,
    REQUIRED_COLUMNS,
    REVIEW_COL,
    record,
)

# A number that parses unambiguously: an optional rupee sign, digits in Western or Indian
# grouping, an optional fraction and an optional percent sign.
PLAIN_NUMBER_PATTERN = r"\A₹?[0-9]++(?:,[0-9]{2,3})*+(?<!,[0-9]{2})(?:[.][0-9]++)?%?\z"
INTEGER = r"\A-?[0-9]++\z"
DECIMAL_PATTERN = r"\A-?[0-9]++[.][0-9]++\z"

# 2^15 HyperLogLog registers give a standard error of about 0.6% at 16 kB per sketch.
SKETCH_PRECISION = 15


def profile_columns(export: DataFrame) -> DataFrame:
    """Profile each string column: null, empty and distinct counts, max length and inferred type."""
    unpivoted = repartition_for_parallelism(export).unpivot(
        [], export.columns, "column_name", "value"
    )
    value = col("value")
    value_type = when(value.rlike(INTEGER), "integer").when(
        value.rlike(DECIMAL_PATTERN), "decimal"
    )
    value_counts = unpivoted.groupBy(
        "column_name",
        fingerprint("value"),
        length("value").alias("length"),
        value_type.alias("shape"),
    ).agg(count("*").alias("n"))
    # A zero count for each column keeps it in the report when the export has no rows.
    zero_counts = [(name, 0) for name in export.columns]
    defaults = create_literal_df(
        export.sparkSession, zero_counts, record(column_name=StringType(), n=LongType())
    )

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    n_values = count_where(isnotnull("length"))
    n_integer, n_decimal = (
        count_where(col("shape") == name) for name in ("integer", "decimal")
    )
    inferred_type = (
        when((n_values == 0) | (n_integer + n_decimal < n_values), "string")
        .when(n_decimal == 0, "integer")
        .otherwise("decimal")
    )
    return (
        value_counts.unionByName(defaults, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_where(isnull("length")).alias("n_null"),
            count_where(col("length") == 0).alias("n_empty"),
            count("length").alias("n_distinct"),
            F.max("length").alias("max_length"),
            n_integer.alias("n_integer"),
            n_decimal.alias("n_decimal"),
            inferred_type.alias("inferred_type"),
        )
    )


def audit_number_parsing(export: DataFrame) -> DataFrame:
    """Count the missing, unreadable, plain and parsed-but-suspect values in each numeric column."""

    def classify_value(name: str) -> Column:
        value = parse_number(name).cast("double")
        is_plain = col(name).rlike(PLAIN_NUMBER_PATTERN)
        if name == "rating_count":
            is_plain &= ~col(name).contains(".")
        outcome = (
            when(isnull(name), "missing")
            .when(isnull(value), "unreadable")
            .when(is_plain, "plain")
            .otherwise("suspect")
        )
        return struct(outcome.alias("outcome"), value.alias("value")).alias(name)

    parsed = repartition_for_parallelism(export.select(*NUMERIC_COLUMNS)).select(
        *map(classify_value, NUMERIC_COLUMNS)
    )
    unpivoted = parsed.unpivot([], parsed.columns, "column_name", "cell")
    return unpivoted.groupBy("column_name", "cell.outcome").agg(
        count("*").alias("n_values"),
        F.min("cell.value").alias("min_value"),
        F.max("cell.value").alias("max_value"),
    )


def find_review_conflicts(export: DataFrame) -> DataFrame:
    """Return reviews with conflicting duplicates and the columns that differ, ignoring link columns."""
    compare_cols = [name for name in REQUIRED_COLUMNS if name != "review_id"]
    versions = (
        filter_duplicate_keys(export, "review_id")
        .groupBy("review_id", *(fingerprint(name).alias(name) for name in compare_cols))
        .count()
    )
    # Wrap values in a struct so that `min` and `max` do not skip nulls.
    diff_conditions = {
        name: F.min(struct(name)) != F.max(struct(name)) for name in compare_cols
    }
    reviews = versions.groupBy("review_id").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
        count_distinct("product_id").alias("n_products"),
        matching_condition_names(diff_conditions).alias("differing_columns"),
    )
    return reviews.filter(col("n_versions") > 1)


def estimate_distinct_ids(export: DataFrame) -> DataFrame:
    """Estimate distinct product, user and review counts, per department and for the whole export."""
    id_cols_by_metric = dict(
        zip(("n_products", "n_users", "n_reviews"), RAW_ID_COLUMNS)
    )
    department = coalesce(substring_index("category", CATEGORY_SEPARATOR, 1), lit(""))

    def build_sketch(id_col: str) -> Column:
        # Hash the id first, because HLL sketches ignore empty strings.
        return hll_sketch_agg(
            when(isnotnull(id_col), xxhash64(id_col)), SKETCH_PRECISION
        )

    departments = export.groupBy(department.alias("department")).agg(
        count("*").alias("n_rows"),
        *(
            build_sketch(id_col).alias(name)
            for name, id_col in id_cols_by_metric.items()
        ),
    )
    total = departments.agg(
        lit(""),
        coalesce(F.sum("n_rows"), lit(0)),
        *map(hll_union_agg, id_cols_by_metric),
    )
    sketches = departments.selectExpr("false AS is_total", "*").union(
        total.selectExpr("true", "*")
    )
    return sketches.withColumns(
        {name: hll_sketch_estimate(name) for name in id_cols_by_metric}
    )


def heavy_ids(export: DataFrame, one_in: int = 100) -> DataFrame:
    """Return exact counts for heavy hitters: ids with at least `1 / one_in` of their column's values.

    A frequent-items sketch finds a bounded set of candidates, and a second pass counts only
    those, so neither pass shuffles more than a few hundred rows per task.
    """
    hashes = export.select(*(xxhash64(name).alias(name) for name in RAW_ID_COLUMNS))
    frequent_hashes = hashes.freqItems(
        list(RAW_ID_COLUMNS), support=1 / (2 * one_in)
    ).first()
    candidates_sql = (
        ", ".join(f"{value}L" for values in frequent_hashes for value in values)
        or "NULL"
    )
    candidate_id = when(expr(f"xxhash64(raw_id) IN ({candidates_sql})"), col("raw_id"))
    counts = (
        unpivot_ids(export).groupBy("id_column", candidate_id.alias("raw_id")).count()
    )
    with_totals = counts.selectExpr(
        *ENTRY_KEY,
        "count AS n_rows",
        "sum(count) OVER (PARTITION BY id_column) AS n_values",
    )
    return with_totals.filter(
        isnotnull("raw_id") & (col("n_rows") * one_in >= col("n_values"))
    )


def id_drift(export: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Compare each id's current index with the index that a full load would assign.

    `previous_owner` is the id currently mapped to the new index.
    """
    new_entries = fit_dictionaries(clean_export(export)).withColumnRenamed(
        "id_index", "new_index"
    )
    entries = dictionaries.select(*ENTRY_KEY, "id_index")
    old_entries = entries.toDF(*ENTRY_KEY, "old_index")
    owners = entries.toDF("id_column", "previous_owner", "new_index")
    drift = new_entries.join(old_entries, ENTRY_KEY, "left").join(
        owners, ["id_column", "new_index"], "left"
    )
    return drift.select(*ENTRY_KEY, "new_index", "old_index", "previous_owner")


def change_report(
    export: DataFrame, listings: DataFrame, dictionaries: DataFrame
) -> DataFrame:
    """Diff an export against the collection: reviews added, removed or with changed numeric values."""
    numeric_values = struct(*NUMERIC_COLUMNS)
    incoming = clean_export(export).select("review_id", numeric_values.alias("new"))
    stored = decode_ids(
        listings.select(REVIEW_COL, numeric_values.alias("old")),
        dictionaries,
        ["review_id"],
    )
    joined = stored.filter(isnotnull("review_id")).join(incoming, "review_id", "full")

    status = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    diff_conditions = {
        n: ~equal_null(f"old.{n}", f"new.{n}") for n in sorted(NUMERIC_COLUMNS)
    }
    changed_cols = when(
        status == "changed", matching_condition_names(diff_conditions)
    ).otherwise(array())
    return joined.filter(~equal_null("old", "new")).select(
        "review_id",
        status.alias("status"),
        changed_cols.alias("changed_columns"),
        col("old.discounted_price").alias("old_price"),
        col("new.discounted_price").alias("new_price"),
    )
