"""Exact median, computed without collecting all of a group's values in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagereel.functions.numbers import ceil_div

_BUCKET_BITS = 14


def lower_median(
    histogram: DataFrame, key_col: str, value_col: str, count_col: str
) -> DataFrame:
    """Return the ``median`` of the integer ``value_col`` per key, taking the lower of two middle values.

    ``histogram`` has one row per key and value, with its frequency in ``count_col``; null values are ignored.
    The median is first located among coarse value buckets and then within its bucket, so a window partition
    holds either a key's buckets or the values of one bucket. The histogram is read twice.
    """
    bucketed = histogram.filter(F.col(value_col).isNotNull()).select(
        F.struct(key_col).alias("group"),
        F.shiftright(value_col, _BUCKET_BITS).alias("bucket"),
        value_col,
        count_col,
    )
    group_window = Window.partitionBy("group")
    bucket_offset = F.sum("size").over(group_window.orderBy("bucket")) - F.col("size")
    median_buckets = (
        bucketed.groupBy("group", "bucket")
        .agg(F.sum(count_col).alias("size"))
        .withColumn(
            "rank", ceil_div(F.sum("size").over(group_window), 2) - bucket_offset
        )
        .filter(F.col("rank").between(1, F.col("size")))
    )
    return (
        bucketed.join(median_buckets, ["group", "bucket"])
        .withColumn(
            "reached",
            F.sum(count_col).over(group_window.orderBy(value_col)) >= F.col("rank"),
        )
        .filter("reached")
        .groupBy("group")
        .agg(F.min(value_col).alias("median"))
        .select(f"group.{key_col}", "median")
    )
