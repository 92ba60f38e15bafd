"""Encode and decode listings as topic messages: one UTF-8 JSON object per row, keyed by review."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    from_json,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from shelfwright.operators.projection import conform_schema
from shelfwright.schemas import LISTING_SCHEMA, RECEIVED_SCHEMA, REVIEW_COL, record

REJECT_SCHEMA = record(*RECEIVED_SCHEMA, reason=StringType())

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# The JSON types allowed for each string-based field type, as reported by `schema_of_variant`.
_ACCEPTED_TYPE_PATTERNS = {
    "string": "^(VOID|STRING)$",
    "array<string>": "^(VOID|ARRAY<(VOID|STRING)>)$",
}
# Matches an object, array, boolean or number that Spark has coerced into a string field.
_NOT_A_STRING = r'\A(?:[{\[]|(?:true|false|"?-?Infinity"?|-?[0-9][-+.0-9eE]*)\z)'


def json_encode(df: DataFrame, key: str = REVIEW_COL) -> DataFrame:
    """Serialize each row to `msg_key` and `msg_value`, omitting null fields from the payload.

    JSON has no NaN or infinity, and Spark would write them as strings that no consumer accepts.
    NaN is omitted like null, and infinity is written as a number that overflows any float.
    """
    float_cols = [
        f.name for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    fields = (
        expr(f"nanvl(`{c}`, NULL) AS `{c}`") if c in float_cols else c
        for c in df.columns
    )
    payload = to_json(struct(*fields), {"ignoreNullFields": "true"})
    if float_cols:
        is_infinite = reduce(or_, (F.abs(name) == float("inf") for name in float_cols))
        infinity_pattern = (
            f'(?<name>"(?:{"|".join(float_cols)})":)"(?<sign>-?)Infinity"'
        )
        sanitized_payload = regexp_replace(
            payload, infinity_pattern, "${name}${sign}1e999"
        )
        payload = when(is_infinite, sanitized_payload).otherwise(payload)
    return df.select(
        col(key).cast("string").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def payload_size() -> Column:
    """Return the payload length in bytes, or null for a null payload."""
    return octet_length("msg_value").cast("long")


def skip_empty_messages(messages: DataFrame) -> DataFrame:
    """Filter out messages with a null or zero-length payload."""
    return messages.filter(payload_size() > 0)


def json_decode(
    messages: DataFrame, schema: StructType = LISTING_SCHEMA, key: str = REVIEW_COL
) -> DataFrame:
    """Parse non-empty messages, adding the payload fields and a rejection `reason` if invalid.

    The reason is the first of `not_utf8`, `not_object` (not exactly one well-formed JSON object),
    `wrong_type` and `no_id` that applies. Missing fields are null and unknown fields are ignored.
    `schema` may contain numbers, strings and arrays of strings.
    """
    # A generator stops the optimizer from inlining the parse into every expression that uses it.
    parsed_df = skip_empty_messages(messages).select(
        "*", explode(_parse_strict_json(schema.fields)).alias("_payload")
    )
    is_object = isnotnull(_parse_strict_json([])[0])
    reason = (
        when(~is_valid_utf8(_text()), "not_utf8")
        .when(isnull("_payload"), when(is_object, "wrong_type").otherwise("not_object"))
        .when(_has_mistyped_text(schema), "wrong_type")
        .when(isnull(f"_payload.{key}"), "no_id")
    )
    fields = (f"_payload.{name}" for name in schema.names)
    return parsed_df.select(*messages.columns, *fields, reason.alias("reason"))


def select_valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the valid decoded messages, without their raw key and value."""
    return decoded_df.filter(isnull("reason")).drop("msg_key", "msg_value", "reason")


def select_rejected_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid messages as received, with their rejection reason."""
    return conform_schema(decoded_df.filter(isnotnull("reason")), REJECT_SCHEMA)


def _text() -> Column:
    return col("msg_value").cast("string")


def _parse_strict_json(fields: list[StructField]) -> Column:
    """Parse the payload into a single-element array holding a struct of `fields`.

    The element is null unless the payload is exactly one JSON object that matches `fields`.
    `from_json` ignores anything after the first value, so the payload is parsed between two
    sentinels that hold its checksum. Both end up at their expected indices only if the payload is
    one complete value with no trailing content.
    """
    sentinel = expr("""concat('{"_seal":"', xxhash64(msg_value), '"}')""")
    wrapped = concat(
        lit('{"items":['), concat_ws(",", sentinel, _text(), sentinel), lit("]}")
    )
    items_type = ArrayType(record(*fields, _seal=StringType()))
    parsed = from_json(
        wrapped, record(items=items_type, corrupt=StringType()), _STRICT_JSON
    )

    def extract_valid_payload(parsed: Column) -> Column:
        header, payload, trailer = (get(parsed["items"], index) for index in range(3))
        checksum = xxhash64("msg_value").cast("string")
        checksums_match = (header["_seal"] == checksum) & (trailer["_seal"] == checksum)
        return when(isnull(parsed["corrupt"]) & checksums_match, payload)

    return transform(array(parsed), extract_valid_payload)


def _has_mistyped_text(schema: StructType) -> Column:
    """Check whether Spark coerced a non-string JSON value into a string in `_payload`.

    A payload is reparsed with variant types only if one of its strings looks like such a value.
    """
    dtypes = {f.name: f.dataType.simpleString() for f in schema}
    accepted_types = {
        name: _ACCEPTED_TYPE_PATTERNS[dtype]
        for name, dtype in dtypes.items()
        if dtype in _ACCEPTED_TYPE_PATTERNS
    }
    if not accepted_types:
        return lit(False)

    def build_precheck_sql(name: str) -> str:
        if dtypes[name] == "string":
            return f"_payload.`{name}` RLIKE r'{_NOT_A_STRING}'"
        return f"exists(_payload.`{name}`, text -> text RLIKE r'{_NOT_A_STRING}')"

    def has_type_mismatch(variants: Column) -> Column:
        mismatches = (
            ~schema_of_variant(variants[c]).rlike(pattern)
            for c, pattern in accepted_types.items()
        )
        return reduce(or_, mismatches, isnull(variants))

    parsed_variants = _parse_strict_json(
        [StructField(name, VariantType()) for name in accepted_types]
    )
    needs_type_check = expr(" OR ".join(map(build_precheck_sql, accepted_types)))
    return when(needs_type_check, exists(parsed_variants, has_type_mismatch))
