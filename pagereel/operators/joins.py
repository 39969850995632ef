"""Join helpers for large inputs and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pagereel.functions.numbers import ceil_div
from pagereel.scratch import materialize
from pagereel.session import get_shuffle_partitions

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_SALTED_KEYS = 10_000
ROWS_PER_SALT = 1_000
# Several salts per task make it unlikely that hash partitioning overloads any one task.
_SALTS_PER_TASK = 16


def salted_join_groups(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint only if it is within both size limits.

    ``max_bytes`` applies to non-numeric columns, measured as strings. Larger tables use a separate shuffle
    join, in which adaptive query execution splits skewed partitions.
    """
    df = materialize(df)
    non_numeric_cols = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    row_string = F.concat_ws(
        "", *[F.col(name).cast("string") for name in non_numeric_cols]
    )
    row_count, size_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(row_string))
    ).first()
    return (
        F.broadcast(df)
        if row_count <= max_rows and (size_bytes or 0) <= max_bytes
        else df
    )


def join_groups(
    df: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join rows to their group summary, salting hot keys to spread them over many tasks.

    ``summaries`` has one row per key, and its ``size`` column holds the key's row count. Rows with a hot
    key are salted by the ``spread_by`` column, and the key's summary is replicated for each salt. Only the
    most frequent keys are broadcast for salting; the rest use salt 0, which exists for every summary.
    """
    max_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    num_salts = F.greatest(
        F.least(ceil_div(F.col(size), rows_per_salt), F.lit(max_salts)), F.lit(1)
    )
    summaries = materialize(summaries).withColumn("_salts", num_salts)
    hot_keys = (
        summaries.filter(F.col("_salts") > 1)
        .orderBy(F.desc(size), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    salted = (
        df.join(F.broadcast(hot_keys.select(*keys, "_salts")), list(keys), "left")
        .withColumn(
            "_salt", F.coalesce(F.pmod(F.xxhash64(spread_by), "_salts"), F.lit(0))
        )
        .drop("_salts")
    )
    replicated = summaries.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    ).drop("_salts")
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")
