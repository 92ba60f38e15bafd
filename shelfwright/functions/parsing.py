"""Expressions that parse shop export strings into typed values. Malformed input never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_replace, split

# Characters stripped from numeric strings before casting, and the category level delimiter.
NOT_DECIMAL = "[^0-9.]"
NOT_DIGIT = "[^0-9]"
CATEGORY_SEPARATOR = "|"


def parse_decimal_text(text: Column | str) -> Column:
    """Parse a string's digits and dots as a float, so `₹1,099` becomes 1099; null if invalid.

    Signs and exponent markers are stripped too: `-5` becomes 5 and `1e3` becomes 13.
    """
    return regexp_replace(text, NOT_DECIMAL, "").try_cast("float")


def parse_count_text(text: Column | str) -> Column:
    """Parse a string's digits as an int; null if there are no digits or the value overflows."""
    return regexp_replace(text, NOT_DIGIT, "").try_cast("int")


def parse_number(column: str) -> Column:
    """Parse a numeric export column: `rating_count` as an int, any other as a float."""
    return (
        parse_count_text(column)
        if column == "rating_count"
        else parse_decimal_text(column)
    )


def split_category(path: Column | str) -> Column:
    """Split a category path into levels, top level first, keeping whitespace and empty levels."""
    return split(path, "\\" + CATEGORY_SEPARATOR)


def department(levels: Column | str = "category_list") -> Column:
    """Return the top-level category, or an empty string if there is none."""
    return coalesce(get(levels, 0), lit(""))
