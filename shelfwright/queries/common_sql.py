"""Shared DuckDB SQL fragments. They favour readability over performance."""

from collections.abc import Iterable

from shelfwright.schemas import (
    DECIMAL_COLUMNS,
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    PRICE_FEATURES,
    RAW_ID_COLUMNS,
    REQUIRED_COLUMNS,
)


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def matching_names_sql(condition: str, names: Iterable[str]) -> str:
    """Build a SQL expression that lists the names for which the condition is true."""
    case_exprs = expand_template(f"CASE WHEN {condition} THEN '@' END", names)
    return f"list_filter([{case_exprs}], lambda name: name IS NOT NULL)"


DEPARTMENT = "coalesce(category_list[1], '')"

LISTINGS = f"""
listings AS (
    SELECT {expand_template("@", LISTING_COLUMNS)}
    FROM (SELECT *, NULL::VARCHAR AS img_link, NULL::VARCHAR AS product_link FROM stored_listings)
)"""

PRODUCTS = """
products AS (
    SELECT * FROM stored_listings
    QUALIFY row_number() OVER (PARTITION BY product_id_indexed ORDER BY review_id_indexed) = 1
)"""

DICTIONARIES = """
dictionaries (id_column, raw_id, id_index) AS (
    SELECT 'product_id', product_id, product_id_indexed FROM product_dictionary
    UNION ALL SELECT 'user_id', user_id, user_id_indexed FROM user_dictionary
    UNION ALL SELECT 'review_id', review_id, review_id_indexed FROM review_dictionary
)"""

# Values that overflow FLOAT are parsed as infinity.
PARSE_DECIMAL_TEMPLATE = """CASE WHEN try_cast(regexp_replace(@, '[^0-9.]', '', 'g') AS DOUBLE) IS NOT NULL
    THEN coalesce(try_cast(regexp_replace(@, '[^0-9.]', '', 'g') AS FLOAT), 'inf'::FLOAT) END"""
PARSE_COUNT_TEMPLATE = "try_cast(regexp_replace(@, '[^0-9]', '', 'g') AS INTEGER)"


def cleaning_ctes(source_table: str = "raw_listings") -> str:
    """Build the `parsed`, `flagged` and `survivors` CTEs to parse, validate and deduplicate rows.

    `parsed` contains every row, with its original text in `raw`.
    """
    return f"""
parsed AS (
    SELECT * REPLACE ({expand_template(f"{PARSE_DECIMAL_TEMPLATE} AS @", DECIMAL_COLUMNS)},
                      {expand_template(f"{PARSE_COUNT_TEMPLATE} AS @", ["rating_count"])}),
           string_split(category, '|') AS category_list, raw
    FROM {source_table} raw
),
flagged AS (
    SELECT *, {matching_names_sql("@ IS NULL", REQUIRED_COLUMNS)} AS bad_columns,
           len(bad_columns) = 0 AS is_complete,
           row_number() OVER (PARTITION BY review_id, is_complete ORDER BY raw) AS copy_no,
           count(*) OVER (PARTITION BY review_id, is_complete) AS n_copies
    FROM parsed
),
survivors AS (SELECT * FROM flagged WHERE is_complete AND copy_no = 1)"""


def id_counts(source_table: str) -> str:
    """Build the `id_counts` CTE with each id's row count and zero-based frequency rank."""
    raw_ids_sql = expand_template(
        f"SELECT '@' AS id_column, @ AS raw_id FROM {source_table}",
        RAW_ID_COLUMNS,
        " UNION ALL ",
    )
    return f"""
id_counts AS (
    SELECT id_column, raw_id, count(*) AS n_rows,
           row_number() OVER (PARTITION BY id_column ORDER BY n_rows DESC, raw_id) - 1 AS id_index
    FROM ({raw_ids_sql}) WHERE raw_id IS NOT NULL GROUP BY id_column, raw_id
)"""


def encoded(source_table: str, dictionary_table: str) -> str:
    """Build the `encoded` CTE, which adds the dictionary index of each raw id column."""
    lookup_template = f"(SELECT id_index FROM {dictionary_table} WHERE id_column = '@' AND raw_id = r.@)"
    return f"encoded AS (SELECT *, {expand_template(f'{lookup_template} AS @_indexed', RAW_ID_COLUMNS)} FROM {source_table} r)"


def scored(source_table: str) -> str:
    """Build the `scored` CTE, adding the random forest's `prediction`. Requires `WITH RECURSIVE`."""
    features_expr = f"[{expand_template('coalesce(@, 0)::DOUBLE', PRICE_FEATURES)}]"
    return f"""
walk (inputs, node_id) AS (
    SELECT inputs, node_id FROM (SELECT DISTINCT {features_expr} AS inputs FROM {source_table}), price_model
    WHERE is_root
    UNION ALL
    SELECT inputs, CASE WHEN inputs[feature_no + 1] <= threshold THEN left_node ELSE right_node END
    FROM walk JOIN price_model USING (node_id) WHERE NOT is_leaf
),
predictions AS (
    SELECT inputs, avg(node_price) AS prediction
    FROM walk JOIN price_model USING (node_id) WHERE is_leaf GROUP BY inputs
),
scored AS (SELECT r.*, prediction FROM {source_table} r JOIN predictions ON inputs = {features_expr})"""


_IS_INTEGER = "json_type(j, '$.@') IN ('BIGINT', 'UBIGINT')"
_JSON_VALUE = {
    "string": "CASE WHEN json_type(j, '$.@') = 'VARCHAR' THEN j ->> '$.@' END",
    "float": f"""CASE WHEN {_IS_INTEGER} OR json_type(j, '$.@') = 'DOUBLE'
        THEN try_cast(try_cast(j ->> '$.@' AS DOUBLE) AS FLOAT) END""",
    "int": f"CASE WHEN {_IS_INTEGER} THEN try_cast(j ->> '$.@' AS INTEGER) END",
    "bigint": f"CASE WHEN {_IS_INTEGER} THEN try_cast(j ->> '$.@' AS BIGINT) END",
    "array<string>": """CASE WHEN json_type(j, '$.@') = 'ARRAY'
        AND list_has_all(['VARCHAR', 'NULL'], json_type(j, '$.@[*]')) THEN j ->> '$.@[*]' END""",
}
_JSON_FIELDS = ", ".join(
    expand_template(f"{_JSON_VALUE[field.dataType.simpleString()]} AS @", [field.name])
    for field in LISTING_SCHEMA
)
_HAS_TYPE_MISMATCH = expand_template(
    "(@ IS NULL AND json_type(j, '$.@') != 'NULL')", LISTING_COLUMNS, " OR "
)

MESSAGES = f"""
payloads AS MATERIALIZED (
    SELECT *, try(decode(msg_value)) AS text, CASE WHEN json_valid(text) THEN text END AS j
    FROM listing_messages WHERE octet_length(msg_value) > 0
),
decoded AS (
    SELECT *, CASE WHEN text IS NULL THEN 'not_utf8'
                   WHEN json_type(j) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
                   WHEN {_HAS_TYPE_MISMATCH} THEN 'wrong_type'
                   WHEN review_id_indexed IS NULL THEN 'no_id' END AS reason
    FROM (SELECT *, {_JSON_FIELDS} FROM payloads)
),
valid AS (
    SELECT msg_offset, sent_at, {expand_template("@", LISTING_COLUMNS)} FROM decoded WHERE reason IS NULL
)"""


def upsert_sql(updates_sql: str) -> str:
    """Build a query for the search index with updates upserted. Updates must have a `msg_offset`."""
    columns = (*LISTING_COLUMNS, "optimized_price")
    return f"""
SELECT {expand_template("arg_max(u.@, (is_update, msg_offset)) AS @", columns)}
FROM (SELECT *, false AS is_update FROM search_index
      UNION ALL BY NAME SELECT *, true AS is_update FROM ({updates_sql})) u
GROUP BY u.review_id_indexed"""


def _multiply_uint32(value: str, factor: int) -> str:
    return f"(({value})::UBIGINT * {factor}::UBIGINT % 4294967296::UBIGINT)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_uint32(value, 2**bits)} | ({value} >> {32 - bits}))"


def _murmur3_mix_k1(word: str) -> str:
    return _multiply_uint32(
        _rotate_left(_multiply_uint32(word, 0xCC9E2D51), 15), 0x1B873593
    )


TOKENS = r"""CASE WHEN about_product = '' THEN ['']
    WHEN regexp_matches(about_product, '[^ \t-\r]') THEN string_split(
        rtrim(regexp_replace(lower(about_product), '[\t-\r]', ' ', 'g'), ' '), ' ')
    ELSE [] END"""


def token_hash_ctes(texts_sql: str, n_buckets: int = 20) -> str:
    """Build the `tokens` and `buckets` CTEs using MurmurHash3 with seed 42. Rows must have an `id`."""
    mixed_state = _rotate_left(f"xor(state, {_murmur3_mix_k1('word')})", 13)
    return f"""
tokens AS (SELECT id, unnest({TOKENS}) AS token FROM ({texts_sql})),
token_words AS (
    SELECT token, strlen(token) AS n, hex(encode(token)) || '00000000' AS digits
    FROM (SELECT DISTINCT token FROM tokens)
),
token_blocks AS (
    SELECT token, n, [
        ('0x' || digits[8 * i + 7 : 8 * i + 8] || digits[8 * i + 5 : 8 * i + 6]
              || digits[8 * i + 3 : 8 * i + 4] || digits[8 * i + 1 : 8 * i + 2])::UBIGINT
        FOR i IN range(n // 4 + 1)] AS words
    FROM token_words
),
token_states AS MATERIALIZED (
    SELECT token, xor(xor(n::UBIGINT, {_murmur3_mix_k1("words[-1]")}), list_reduce(
        list_prepend(42::UBIGINT, words[1 : n // 4]),
        lambda state, word: {_multiply_uint32(f"{_multiply_uint32(mixed_state, 5)} + {0xE6546B64}", 1)})) AS h
    FROM token_blocks
),
buckets AS (
    SELECT token, {_multiply_uint32("xor(h, h >> 16)", 0x85EBCA6B)} AS h1,
           {_multiply_uint32("xor(h1, h1 >> 13)", 0xC2B2AE35)} AS h2, xor(h2, h2 >> 16)::BIGINT AS h3,
           (((h3 - h3 // 2147483648 * 4294967296) % {n_buckets} + {n_buckets})
               % {n_buckets})::INTEGER AS bucket
    FROM token_states
)"""


def tfidf_ctes(texts_sql: str, n_buckets: int = 20, fitted_on: str = "true") -> str:
    """Extend `token_hash_ctes` with an `entries` CTE holding each text's TF-IDF vector entries.

    IDF weights are fitted on the rows matching the `fitted_on` predicate.
    """
    return f"""{token_hash_ctes(texts_sql, n_buckets)},
counts AS (
    SELECT id, bucket, count(*) AS term_count FROM tokens JOIN buckets USING (token) GROUP BY ALL
),
weighted AS (
    SELECT *, term_count * ln(((SELECT count(*) FROM ({texts_sql}) WHERE {fitted_on}) + 1)
        / (count(*) FILTER ({fitted_on}) OVER (PARTITION BY bucket) + 1)) AS tfidf
    FROM counts
),
entries AS (
    SELECT *, CASE WHEN tfidf = 0 THEN 0
        ELSE tfidf / sqrt(sum(tfidf * tfidf) OVER (PARTITION BY id)) END AS unit_weight
    FROM weighted
)"""


DOCUMENT_TEXTS = "SELECT review_id_indexed AS id, about_product FROM stored_listings"
PRODUCT_TEXTS = "SELECT product_id_indexed AS id, about_product FROM products"

WORDS = r"unnest(regexp_extract_all(lower(@), '[^ \t-\r]+'))"

WORD_VECTORS = f"""{PRODUCTS},
word_counts AS (
    SELECT id, word, count(*) AS n
    FROM (SELECT product_id_indexed AS id, {expand_template(WORDS, ["about_product"])} AS word FROM products)
    GROUP BY ALL
),
vocabulary AS (
    SELECT word, ln(((SELECT count(*) FROM products) + 1) / (count(*) + 1)) AS idf
    FROM word_counts GROUP BY word
),
weights AS (SELECT id, word, n * idf AS weight FROM word_counts JOIN vocabulary USING (word)),
units AS (
    SELECT id, word, weight / sqrt(sum(weight * weight) OVER (PARTITION BY id)) AS unit
    FROM weights WHERE weight > 0
)"""
