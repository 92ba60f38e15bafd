"""Arithmetic on vectors stored as arrays of doubles."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    expr,
    lit,
    map_values,
    map_zip_with,
    size,
    sqrt,
    try_divide,
    zip_with,
)


def array_sum(values: Column | str) -> Column:
    """Sum an array's elements from left to right."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def length(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm of a vector."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def distance(left: Column | str, right: Column | str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return length(zip_with(left, right, lambda a, b: a - b))


def direction(vector: Column | str) -> Column:
    """Normalize a vector to unit length, leaving a zero vector unchanged."""
    return zip_with(
        vector,
        array_repeat(length(vector), size(vector)),
        lambda value, norm: coalesce(try_divide(value, norm), value),
    )


def mean_vector(column: str, n_dims: int) -> Column:
    """Aggregate a group's vectors of size `n_dims` into their element-wise mean."""
    return expr(f"array({', '.join(f'avg(`{column}`[{i}])' for i in range(n_dims))})")


def sparse_dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two sparse vectors stored as term-to-weight maps."""
    products = map_zip_with(left, right, lambda _, a, b: coalesce(a * b, lit(0.0)))
    return array_sum(map_values(products))
