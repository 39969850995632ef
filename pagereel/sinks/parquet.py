"""Read and write Parquet folders, with or without partitioning."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagereel.functions.documents import constant_map
from pagereel.session import (
    small_file_scan_conf,
    get_shuffle_partitions,
    using_settings,
)
from pagereel.storage import AnyPath, Location

ACCEPTED, QUARANTINED = "accepted", "quarantined"
# Salts hash to tasks unevenly, so a skewed partition gets several salts for each task it should span.
_SALTS_PER_TASK = 4


def store(df: DataFrame, path: AnyPath, *partition_by: str) -> DataFrame:
    """Write ``df`` to a folder that must not exist yet, and read it back."""
    df.write.partitionBy(*partition_by).parquet(str(path))
    return read_parquet_folder(df.sparkSession, path, df.schema)


def store_with_quarantine(df: DataFrame, path: AnyPath, is_sound: Column) -> DataFrame:
    """Like ``store``, with the sound rows under ``outcome=accepted`` and the others under ``outcome=quarantined``.

    A single write fills both, so a row can end neither in both nor in none.
    """
    classified_df = df.withColumn(
        "outcome", F.when(is_sound, ACCEPTED).otherwise(QUARANTINED)
    )
    # Allow more concurrent writers than there are outcomes; otherwise each task sorts its rows by outcome.
    with using_settings(
        df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        return store(classified_df, path, "outcome")


def read_parquet_folder(
    spark: SparkSession, path: AnyPath, schema: StructType | str
) -> DataFrame:
    """Read a Parquet folder with an explicit schema and any number of partitions."""
    with small_file_scan_conf(spark):
        return spark.read.schema(schema).parquet(str(path))


def write_partitions(
    df: DataFrame,
    path: AnyPath,
    partition_col: str,
    spread_by: str,
    mode: str = "errorifexists",
) -> set[str]:
    """Write ``df`` partitioned by a day or month column, by default to a folder that must not exist yet.

    A small partition gets one file. A skewed partition, with more rows than the per-task average, is salted on
    the ``spread_by`` column and split across tasks. Returns the written partition values as strings.
    """
    partition_key = F.coalesce(F.col(partition_col).cast("string"), F.lit(""))
    num_tasks = get_shuffle_partitions(df.sparkSession)
    row_counts = Counter(dict(df.groupBy(partition_key).count().collect()))
    rows_per_task = row_counts.total() / num_tasks
    salt_counts = {
        value: round(_SALTS_PER_TASK * count / rows_per_task)
        for value, count in row_counts.most_common()
        if count > rows_per_task
    }
    num_salts = F.coalesce(constant_map(salt_counts, "int")[partition_key], F.lit(1))
    writer = df.repartition(
        num_tasks, partition_key, F.pmod(F.xxhash64(spread_by), num_salts)
    ).write.partitionBy(partition_col)
    writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(str(path))
    return set(row_counts)


def replace_partitions(
    df: DataFrame,
    path: AnyPath,
    partition_col: str,
    spread_by: str,
    values: Iterable = (),
) -> None:
    """Overwrite the partitions present in ``df`` and leave all others untouched.

    Partitions listed in ``values`` (dates or simple strings) are always overwritten, so they end up empty
    if ``df`` has no rows for them.
    """
    written_values = write_partitions(
        df, path, partition_col, spread_by, mode="overwrite"
    )
    for value in set(map(str, values)) - written_values:
        df.drop(partition_col).limit(0).write.mode("overwrite").parquet(
            str(Location(path) / f"{partition_col}={value}")
        )
