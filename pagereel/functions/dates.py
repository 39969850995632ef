"""Expressions for dates and timezone-naive timestamps, all independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(date_str: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string, returning null if it is not a valid date."""
    return F.when(
        date_str.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), date_str.try_cast("date")
    )


def parse_year_month(date_str: Column) -> Column:
    """Extract ``YYYY-MM`` from a date string, returning null if it is not a valid date."""
    return F.when(parse_date(date_str).isNotNull(), F.substring(date_str, 1, 7))


def is_date_between(date_str: Column, start: date, end: date) -> Column:
    """Check whether the string is a valid date from ``start`` to ``end`` inclusive. Never returns null.

    ISO dates sort lexicographically, so comparing the raw string allows predicate pushdown to the Parquet scan.
    """
    return (
        date_str.between(start.isoformat(), end.isoformat())
        & parse_date(date_str).isNotNull()
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded towards negative infinity."""
    return F.floor((end - start).cast("decimal(20, 6)")).cast("bigint")
