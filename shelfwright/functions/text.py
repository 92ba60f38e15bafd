"""Tokenize descriptions into lowercase terms, splitting on ASCII whitespace and keeping punctuation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    isnull,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    rtrim,
    split,
    when,
)


def _normalize_case_and_whitespace(text: Column | str) -> Column:
    """Lowercase the text and replace each ASCII whitespace character with a space."""
    return regexp_replace(lower(text), r"[\t-\r]", " ")


def tokenize(text: Column | str) -> Column:
    """Tokenize like MLlib's `Tokenizer`, but return an empty array for null instead of failing.

    Splits on every whitespace character, so leading and consecutive whitespace yields empty tokens.
    Trailing empty tokens are dropped, except that an empty string yields one empty token.
    """
    trimmed = rtrim(_normalize_case_and_whitespace(text))
    is_blank = isnull(text) | regexp_like(text, lit(r"\A[ \t-\r]++\z"))
    return when(is_blank, array()).otherwise(split(trimmed, " "))


def words(text: Column | str) -> Column:
    """Return the non-empty tokens of the text; null for null input."""
    return array_remove(split(_normalize_case_and_whitespace(text), " "), "")
