"""Column expressions for comparing values and rows."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    lit,
    octet_length,
    sha2,
    when,
)

# Compare scores at this precision so that floating-point summation order cannot affect rankings.
SCORE_DECIMALS = 9

_DIGEST_LENGTH = 64


def round_score(score: Column | str) -> Column:
    """Round a score to the precision used for ranking and threshold checks."""
    return F.round(score, SCORE_DECIMALS)


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    names_or_nulls = (
        when(condition, lit(name)) for name, condition in conditions.items()
    )
    return array_compact(array(*names_or_nulls))


def fingerprint(column: str) -> Column:
    """Return a compact key for equality checks on a text column; null for null input.

    Long values are replaced by the SHA-256 digest of the full text to reduce shuffle size.
    """
    is_long = octet_length(column) >= _DIGEST_LENGTH
    return when(is_long, sha2(column, 256)).otherwise(col(column))
