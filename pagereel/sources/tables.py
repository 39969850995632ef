"""Read the Parquet tables in a data folder, each stored as ``NAME.parquet`` (a single file or a folder)."""

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pagereel.schemas import TABLES
from pagereel.storage import Location

# By default a file stream silently skips files that are a week older than the newest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for a transformation whose per-row cost far exceeds the cost of a shuffle.

    Spark reads each Parquet row group in one task, so a single-file table with too few row groups to keep
    the cores busy is repartitioned across them first. Other tables are not shuffled.
    """
    df = read_table(spark, data_dir, name)
    file = Location(table_path(data_dir, name))
    if not file.size():
        return df
    num_cores = spark.sparkContext.defaultParallelism
    with file.open() as input_stream:
        return (
            df.repartition(num_cores)
            if 2 * pq.read_metadata(input_stream).num_row_groups < num_cores
            else df
        )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's existing and new files. The micro-batch size defaults to 1 GiB per core."""
    batch_bytes = max_batch_bytes or spark.sparkContext.defaultParallelism << 30
    reader = spark.readStream.schema(TABLES[name]).options(
        maxBytesPerTrigger=batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS
    )
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
