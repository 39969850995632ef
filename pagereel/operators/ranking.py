"""Top-N selection per group and window-based deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagereel.operators.crowds import hot_key_conditions
from pagereel.session import get_shuffle_partitions


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    places: int,
) -> DataFrame:
    """Return the first ``places`` rows of each group, with the 1-based row number in ``place``.

    Spark pushes a row-number limit of up to 1000 below the shuffle, so each task shuffles only
    its top rows, even for a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= places)


def drop_exact_duplicates(
    df: DataFrame, key: str, cluster_by: str | None = None
) -> DataFrame:
    """Deduplicate by ``key``, assuming that rows with the same key are equal in all columns.

    Unlike ``dropDuplicates``, which aggregates each column separately, this passes rows through unchanged.

    ``cluster_by`` names a column of the key's type that groups rows with mostly equal values, such as a movie's
    listings. Those rows are then adjacent in the shuffle, so their repeated values compress well. This costs two
    extra passes over the two columns: one detects hot values, and one checks that no key spans several partitions.
    """
    deduped_by_key = top_n_per_group(df, [key], [key], places=1).drop("place")
    if cluster_by is None:
        return deduped_by_key

    is_hot_key, is_hot_cluster = hot_key_conditions(df, key, cluster_by)
    skip_clustering = is_hot_cluster | F.isnull(cluster_by) | F.isnull(key)
    partition_key = F.when(skip_clustering, F.col(key)).otherwise(F.col(cluster_by))
    non_hot_rows = df.filter(~is_hot_key)
    if _has_key_split_across_partitions(non_hot_rows, key, partition_key):
        return deduped_by_key

    # Pin the partition count: AQE would coalesce partitions by compressed size, giving each task more rows to sort.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    clustered = non_hot_rows.sortWithinPartitions(cluster_by, key).repartition(
        num_partitions, partition_key
    )
    deduped_by_cluster = top_n_per_group(
        clustered, [partition_key, key], [key], places=1
    ).drop("place")
    # Hot keys must be shuffled by the key itself for each task to drop their duplicates map-side.
    return deduped_by_cluster.union(drop_exact_duplicates(df.filter(is_hot_key), key))


def _has_key_split_across_partitions(
    df: DataFrame, key: str, partition_key: Column
) -> bool:
    """Return whether any key has more than one ``partition_key``, which would leave duplicates undetected."""
    # Nearly all keys are unique, so partial aggregation before the shuffle would only make the rows wider.
    key_pairs = df.select(key, partition_key.alias("route")).repartition(
        get_shuffle_partitions(df.sparkSession), key
    )
    return (
        not key_pairs.groupBy(key)
        .agg((F.min("route") != F.max("route")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )
