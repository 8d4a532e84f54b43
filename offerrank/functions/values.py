"""Comparisons and flags with explicit null handling."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, greatest, lit


def non_null_equal(left: str, right: str) -> Column:
    """Return true if both columns are non-null and equal, otherwise false. Two nulls do not match."""
    return coalesce(col(left) == col(right), lit(False))


def flag_equal(column: str, value: str) -> Column:
    """Return 1 if the column equals `value`, otherwise 0."""
    return col(column).eqNullSafe(value).cast("int")


def subtract_clamped(column: str, amount: int) -> Column:
    """Subtract `amount` from a count, clamping the result at zero."""
    return greatest(col(column) - amount, lit(0)).cast("bigint")


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def or_empty(values: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(values, array())
