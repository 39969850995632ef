"""Upsert newer rows into a movie table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_newer(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert by id: insert new ids, and replace a whole target row if the source row was fetched strictly later.

    Both sides must have one row per non-null ``id``. Stale or redelivered rows have no effect. The
    ``action`` column records whether a row was ``inserted``, ``updated`` or ``kept``.
    """
    row = F.struct(*target.columns)
    old = F.col("old")
    new = F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new["fetched_at"] > old["fetched_at"], "updated")
        .otherwise("kept")
    )
    return (
        target.select("id", row.alias("old"))
        .join(source.select("id", row.alias("new")), "id", "full")
        .select(
            F.when(action == "kept", old).otherwise(new).alias("row"),
            action.alias("action"),
        )
        .select("row.*", "action")
    )


def filter_newer_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the source rows that ``merge_newer`` would insert or update."""
    existing = target.select(
        F.col("id").alias("_id"), F.col("fetched_at").alias("_fetched_at")
    )
    is_stale = (F.col("id") == F.col("_id")) & (
        F.col("fetched_at") <= F.col("_fetched_at")
    )
    return source.join(existing, is_stale, "left_anti")
