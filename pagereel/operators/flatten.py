"""Flatten nested pages into one row per record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_with_slot(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode an array column into one row per element, as ``output_col`` with its 1-based position in ``slot``.

    Rows with a null or empty array are preserved, with null in both columns.
    """
    other_cols = [name for name in df.columns if name != array_col]
    exploded = df.select(
        *other_cols, F.posexplode_outer(array_col).alias("slot", output_col)
    )
    return exploded.withColumn("slot", F.col("slot") + 1)


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Return one row per element of ``results``, with the other page columns, ``slot`` and the record's fields."""
    return (
        explode_with_slot(pages, "results", "record")
        .select("*", "record.*")
        .drop("record")
    )
