"""Detection of hot keys, which have too many rows for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagereel.operators.joins import MAX_SALTED_KEYS
from pagereel.session import get_shuffle_partitions

# A key is hot if its row count exceeds this fraction of the average rows per task.
_HOT_KEY_TASK_FRACTION = 0.02
_SAMPLE_FRACTION = 0.01
# Sample counts this low indicate noise or a key too rare to cause skew.
_SAMPLE_NOISE_HITS = 10


def hot_key_conditions(df: DataFrame, *columns: str) -> list[Column]:
    """Return a non-null hot key predicate for each column. Columns must share a type; null can be a hot key.

    Hot keys come from a sample, so use the predicates only to route rows, never to determine results. The keys
    are inlined as literals and limited to the ``MAX_SALTED_KEYS`` most frequent.
    """
    sampled = (
        df.select(*columns)
        .sample(_SAMPLE_FRACTION, seed=1)
        .unpivot([], None, "column", "value")
    )
    counts = sampled.groupBy("column", "value").count()
    rows_per_task = (
        counts.select(F.sum("count")).scalar()
        / len(columns)
        / get_shuffle_partitions(df.sparkSession)
    )
    hot_keys = counts.filter(
        F.col("count")
        > F.greatest(rows_per_task * _HOT_KEY_TASK_FRACTION, F.lit(_SAMPLE_NOISE_HITS))
    )
    top_keys = hot_keys.orderBy(F.desc("count")).limit(MAX_SALTED_KEYS).collect()
    return [
        _null_safe_isin(
            F.col(name), [row.value for row in top_keys if row.column == name]
        )
        for name in columns
    ]


def _null_safe_isin(column: Column, values: list) -> Column:
    """Null-safe ``isin``. An empty list constant-folds to false, so Spark prunes any scan filtered by it."""
    non_null_values = [value for value in values if value is not None]
    return (column.isNotNull() & column.isin(non_null_values)) | (
        column.isNull() & (None in values)
    )
