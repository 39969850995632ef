"""Single-pass profiling of column types and missing values for any flat table."""

from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from pagereel.functions.text import PLACEHOLDER

MISSING_REASONS = ("nulls", "nans", "blanks", "placeholders", "null_words")
# Comparing against each case variant is far cheaper than decoding a long string to lowercase it.
_NAN_SPELLINGS = ["".join(chars) for chars in product("nN", "aA", "nN")]


def _missing_conditions(field: StructField) -> dict[str, Column]:
    """Return the mutually exclusive missing-value conditions for this column's type, keyed by reason."""
    value = F.col(field.name)
    conditions = {"nulls": value.isNull()}
    if isinstance(field.dataType, FloatType | DoubleType):
        conditions["nans"] = F.isnan(value)
    elif isinstance(field.dataType, StringType):
        conditions["nans"] = F.trim(value).isin(_NAN_SPELLINGS)
        conditions["blanks"] = value == ""
        conditions["placeholders"] = value == PLACEHOLDER
        conditions["null_words"] = value.contains("None") | value.contains("NULL")
    return conditions


def profile_missing_values(
    df: DataFrame, count_placeholders: bool = False
) -> DataFrame:
    """Return one row of per-column counts of values that are null, NaN, ``''`` or contain "None" or "NULL"."""

    def is_missing(field: StructField) -> Column:
        conditions = [
            cond
            for reason, cond in _missing_conditions(field).items()
            if count_placeholders or reason != "placeholders"
        ]
        return reduce(or_, conditions)

    return df.agg(
        *[F.count_if(is_missing(field)).alias(field.name) for field in df.schema]
    )


def count_missing_by_reason(df: DataFrame) -> DataFrame:
    """Return one row per column with its missing-value counts by reason and its count of present values."""

    def build_column_stats(field: StructField) -> Column:
        counts = {
            reason: F.count_if(cond)
            for reason, cond in _missing_conditions(field).items()
        }
        zero = F.lit(0).cast("bigint")
        return F.struct(
            F.lit(field.name).alias("column_name"),
            *[counts.get(reason, zero).alias(reason) for reason in MISSING_REASONS],
            (F.count("*") - sum(counts.values())).alias("present"),
        )

    return df.agg(F.array(*map(build_column_stats, df.schema)).alias("columns")).select(
        F.inline("columns")
    )


def column_types(df: DataFrame) -> DataFrame:
    """Return the ``ordinal``, ``column_name`` and ``column_type`` of each column, without scanning the data."""
    columns = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("column_type"),
        )
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.sparkSession.tvf.inline(F.array(*columns))
