import numpy as np
import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql.functions import col, expr, lit

from shelfwright.functions.compare import fingerprint
from shelfwright.functions.parsing import (
    department,
    parse_count_text,
    parse_decimal_text,
    split_category,
)
from shelfwright.functions.text import tokenize, words
from shelfwright.functions.vectors import direction, distance, sparse_dot
from tests.samples import table


def evaluate(spark, column_fn, values, data_type="string") -> list:
    df = table(spark, list(zip(values)), f"value {data_type}")
    return [row[0] for row in df.select(column_fn("value")).collect()]


def test_numeric_parsers_strip_non_numeric_characters(spark):
    cases = {
        "₹1,39,900": (139900, 139900),
        "64%": (64, 64),
        "4.2": (4.2, 42),
        "-5": (5, 5),
        "1e3": (13, 13),
        "Rs. 499": (0.499, 499),
        "5.": (5, 5),
        "1.2.3": (None, 123),
        "3,000,000,000": (3e9, None),
        "४९९": (None, None),
        "NaN": (None, None),
        "": (None, None),
        None: (None, None),
    }
    expected_decimals = [
        None if value is None else np.float32(value) for value, _ in cases.values()
    ]
    assert evaluate(spark, parse_decimal_text, cases) == expected_decimals
    assert evaluate(spark, parse_count_text, cases) == [
        count for _, count in cases.values()
    ]


def test_split_category_preserves_empty_and_padded_levels(spark):
    levels = evaluate(spark, split_category, ["a| b||", "", None])
    assert levels == [["a", " b", "", ""], [""], None]


def test_missing_department_defaults_to_empty_string(spark):
    paths = [["a", "b"], [None, "b"], [], None]
    assert evaluate(spark, department, paths, "array<string>") == ["a", "", "", ""]


def test_tokenize_preserves_leading_and_interior_empty_tokens(spark):
    texts = ["USB  cable,\tFast ", " usb", "", " \n", None, "a\xa0b"]
    expected_tokens = [
        ["usb", "", "cable,", "fast"],
        ["", "usb"],
        [""],
        [],
        [],
        ["a\xa0b"],
    ]
    assert evaluate(spark, tokenize, texts) == expected_tokens
    assert evaluate(spark, words, texts[:3]) == [["usb", "cable,", "fast"], ["usb"], []]


def test_tokenize_matches_mllib_tokenizer(spark):
    rng = np.random.default_rng(0)
    alphabet = list(" \t\n\x0b\f\r\x1c\x85\xa0\N{EM SPACE}aBÉİß耐,\U0001f50b")
    texts = ["".join(rng.choice(alphabet, rng.integers(8))) for _ in range(3000)]
    df = table(spark, list(zip(texts)), "text string")
    tokenized_df = Tokenizer(inputCol="text", outputCol="expected").transform(df)
    assert tokenized_df.filter(tokenize("text") != col("expected")).collect() == []


def test_fingerprint_depends_on_full_text(spark):
    texts = ["x" * 500 + "a", "x" * 500 + "b", "x" * 500 + "a", "short", None]
    first, second, duplicate, short, null = evaluate(spark, fingerprint, texts)
    assert first == duplicate != second
    assert (len(first), short, null) == (64, "short", None)
    assert evaluate(spark, fingerprint, [first]) != [first]


def test_vector_arithmetic(spark):
    vectors = [[3.0, 4.0], [0.0, 0.0]]
    assert evaluate(spark, direction, vectors, "array<double>") == [
        [0.6, 0.8],
        [0.0, 0.0],
    ]
    left = expr("map('a', 2D, 'b', 3D)")
    right = expr("map('c', 7D, 'b', 5D)")
    result_df = spark.range(1).select(
        distance(*map(lit, vectors)), sparse_dot(left, right)
    )
    assert tuple(result_df.first()) == pytest.approx((5, 15))
