"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sort keys that determine the latest listing, regardless of arrival order.
LISTING_ORDER = ("fetched_at", "listing_id")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], **aggs: Column
) -> DataFrame:
    """Return the last row per key according to ``order_by``, plus any aggregates over all of the key's rows.

    Null keys are grouped like any other. This uses an aggregation rather than a window, so partial aggregation
    reduces the rows before the shuffle and a key with a third of all rows costs no more than a rare one.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    grouped = df.groupBy(*keys).agg(
        latest, *[agg.alias(name) for name, agg in aggs.items()]
    )
    return grouped.select(*keys, "_latest.*", *aggs).select(*df.columns, *aggs)
