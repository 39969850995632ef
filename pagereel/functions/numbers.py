"""Expressions for numeric columns that may contain null, NaN or infinite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """Check whether the value is finite. Returns null for null and false for NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def is_valid_popularity(value: Column) -> Column:
    """Check whether the value is finite and non-negative."""
    return (value >= 0) & (value < float("inf"))


def is_valid_rating(value: Column) -> Column:
    """Check whether the rating is between 0 and 10 inclusive."""
    return value.between(0, 10)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return the ceiling of ``dividend / divisor`` using integer arithmetic. The dividend must be non-negative."""
    return F.call_function("div", dividend + (divisor - 1), F.lit(divisor))
