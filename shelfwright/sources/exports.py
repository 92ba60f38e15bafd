"""Read and write shop exports as CSV files with a header row."""

import csv
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    concat,
    from_csv,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    sha2,
    when,
)
from pyspark.sql.types import StringType, StructType

from shelfwright.operators.projection import (
    conform_schema,
    create_literal_df,
    union_all,
)
from shelfwright.schemas import EXPORT_COLUMNS, EXPORT_SCHEMA, LINK_COLUMNS, record

# Quotes are escaped by doubling them.
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}
# Disable quoting and use Unicode non-characters as the delimiter to read each line as one field.
_WHOLE_LINE_OPTIONS = {"header": "true", "quote": "", "sep": "\ufdd0\ufdd1"}

# Matches a record truncated immediately after a field's opening quote.
_ENDS_ON_OPENING_QUOTE = r'\A(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?+,)*+"\z'
_BLANK_PATTERN = r"\A\s*\z"

# Candidate types for schema inference, narrowest first, with the pattern their values must match.
_TYPE_INFERENCE_PATTERNS = {
    "int": r"\A[-+]?[0-9]+\z",
    "bigint": r"\A[-+]?[0-9]+\z",
    "double": r"\A[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z",
}


def csv_scan(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | None = EXPORT_SCHEMA,
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files, matching columns to `schema` by header name. Infer types if it is None.

    Short records are padded with nulls, extra fields are ignored and an unclosed quote extends to
    the end of its line. Column order may differ between files. With `multi_line`, quoted fields
    can span lines instead, which makes the files unsplittable.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    files_by_header = _group_files_by_header(spark, paths)
    column_names = [name for header in files_by_header for name in header]
    target_schema = schema or record(**dict.fromkeys(column_names, StringType()))

    def read_file_group(header: tuple[str, ...]) -> DataFrame:
        reader = spark.read.option("recursiveFileLookup", True)
        if multi_line:
            reader = reader.options(**CSV_OPTIONS, header=True, multiLine=True)
            df = reader.schema(_string_schema_ddl(len(header))).csv(paths)
        else:
            df = reader.options(**_WHOLE_LINE_OPTIONS).schema("line string").csv(paths)
        if len(files_by_header) > 1:
            df = df.filter(col("_metadata.file_path").isin(files_by_header[header]))
        df = _drop_blank_lines(df) if multi_line else _split_fields(df, len(header))
        df = df.toDF(*header)
        return (
            _bind_by_name(df, schema, files_by_header[header][0])
            if schema
            else df.to(target_schema)
        )

    df = (
        union_all(map(read_file_group, files_by_header))
        if files_by_header
        else create_literal_df(spark, [], target_schema)
    )
    return df if schema else infer_types(df)


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each column to the first of int, bigint and double that fits all its values, if any."""
    if not df.columns:
        return df
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))

    def infer_column_type(name: str) -> Column:
        def all_values_fit(dtype: str) -> Column:
            is_valid = col(name).rlike(_TYPE_INFERENCE_PATTERNS[dtype]) & isnotnull(
                col(name).try_cast(dtype)
            )
            return bool_and(when(isnotnull(name), is_valid))

        return coalesce(
            *(when(all_values_fit(dtype), dtype) for dtype in _TYPE_INFERENCE_PATTERNS),
            lit("string"),
        )

    inferred_types = renamed_df.agg(*map(infer_column_type, renamed_df.columns)).first()
    typed_columns = (
        col(name).cast(dtype) for name, dtype in zip(renamed_df.columns, inferred_types)
    )
    return renamed_df.select(*typed_columns).toDF(*df.columns)


def read_export(
    spark: SparkSession, path: str, file_format: str = "csv", multi_line: bool = False
) -> DataFrame:
    """Read an export's 16 string columns from CSV files or a landing table."""
    if file_format == "csv":
        return csv_scan(spark, path, multi_line=multi_line)
    return _bind_by_name(spark.read.format(file_format).load(path), EXPORT_SCHEMA, path)


def read_export_stream(
    spark: SparkSession,
    input_dir: str,
    file_format: str = "csv",
    max_files: int | None = None,
) -> DataFrame:
    """Stream export files as they arrive in `input_dir`. CSV files need the standard header."""
    reader = spark.readStream.format(file_format)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_format != "csv":
        return reader.schema(EXPORT_SCHEMA).load(input_dir)
    # Name the single column after the full header line so that Spark validates each file's header.
    reader = reader.schema(record(**{",".join(EXPORT_COLUMNS): StringType()}))
    lines_df = (
        reader.options(**_WHOLE_LINE_OPTIONS, enforceSchema=False)
        .load(input_dir)
        .toDF("line")
    )
    return _split_fields(lines_df, len(EXPORT_COLUMNS)).toDF(*EXPORT_COLUMNS)


def unpack_csv_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write archived export lines (`line_no`, `line_text`) to CSV files without modifying them.

    If no record spans lines and all exports share one header, the original files do not need to
    be reassembled: each task writes a header followed by the lines in its partition.
    """
    header = ",".join(EXPORT_COLUMNS)

    def prepend_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(batches):
            if i == 0:
                yield pa.record_batch([[header]], batch.schema)
            yield batch

    records_df = lines_df.filter(col("line_no") > 1).select("line_text")
    output_df = records_df.mapInArrow(prepend_header, records_df.schema)
    output_df.write.option("maxRecordsPerFile", 0).text(output_dir)


def unpack_csv_files(lines_df: DataFrame, output_dir: str) -> None:
    """Reassemble archived lines into one file per `file_name`, as multi-line records require."""
    keyed_df = lines_df.select(
        sha2("file_name", 256).alias("file"), "line_no", "line_text"
    )
    sorted_df = (
        keyed_df.repartition("file")
        .sortWithinPartitions("file", "line_no")
        .drop("line_no")
    )
    sorted_df.write.option("maxRecordsPerFile", 0).partitionBy("file").text(output_dir)


def _group_files_by_header(
    spark: SparkSession, paths: list[str]
) -> dict[tuple[str, ...], list[str]]:
    """Group files by header, reading only the first split and collecting at most one row each."""
    lines_df = spark.read.text(paths, recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    lines_df = lines_df.select(
        "_metadata.file_path", monotonically_increasing_id().alias("n"), "value"
    )
    non_blank_df = lines_df.filter(~col("value").rlike(_BLANK_PATTERN))
    files_by_header = defaultdict(list)
    for path, header_line in sorted(
        non_blank_df.groupBy("file_path").agg(min_by("value", "n")).collect()
    ):
        files_by_header[tuple(next(csv.reader([header_line])))].append(path)
    return files_by_header


def _string_schema_ddl(n_columns: int) -> str:
    return ", ".join(f"c{i} string" for i in range(n_columns))


def _split_fields(lines_df: DataFrame, n_columns: int) -> DataFrame:
    # Close a trailing opening quote, or Spark would parse it as the value of an empty field.
    line = col("line")
    closing_quote = when(
        line.endswith('"') & line.rlike(_ENDS_ON_OPENING_QUOTE), '"'
    ).otherwise("")
    fields = from_csv(
        concat(line, closing_quote), _string_schema_ddl(n_columns), CSV_OPTIONS
    )
    # A generator expression stops the optimizer from re-parsing the line for each field filter.
    return lines_df.select(inline(array(fields)))


def _drop_blank_lines(df: DataFrame) -> DataFrame:
    first_column, *other_columns = df.columns
    others_are_null = isnull(coalesce(lit(None), *other_columns))
    return df.filter(
        ~(col(first_column).rlike(_BLANK_PATTERN).eqNullSafe(True) & others_are_null)
    )


def _bind_by_name(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    # A missing required column makes every row incomplete, so a load would empty the collection.
    missing_columns = [
        name for name in schema.names if name not in (*df.columns, *LINK_COLUMNS)
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    return conform_schema(df, schema)
