"""Approximate aggregations using fixed-size sketches. Listings are scanned once and raw rows are never shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagereel.functions.numbers import is_finite

# 2**14 registers take 8 KB and give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# The error of a count is at most 3.5 / _TRACKED_VALUES of the total row count.
_TRACKED_VALUES = 10_000
# Sketches are merged in this many groups first, so no single task merges the sketches of every input split.
_MERGE_GROUPS = 64

PERCENTILES = (50, 90, 99)
HEAVY_HITTER_FIELDS = ("id", "original_title", "release_date")


def build_daily_sketches(listings: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of movie ids per ``fetch_day``. Stored sketches can be merged for any period."""
    by_day = listings.filter(F.col("id").isNotNull()).groupBy(
        F.to_date("fetched_at").alias("fetch_day")
    )
    return by_day.agg(F.hll_sketch_agg("id", _DISTINCT_SKETCH_BITS).alias("sketch"))


def estimate_distinct_movies(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and overall distinct movie counts from daily sketches. Weeks start on Monday."""
    day = F.col("fetch_day")
    period_starts = F.create_map(
        F.lit("day"),
        day,
        F.lit("week"),
        day - F.weekday(day),
        F.lit("all"),
        F.lit(None),
    )
    return (
        sketches.select("*", F.explode(period_starts).alias("period", "start"))
        .groupBy("period", "start")
        .agg(
            F.min(day).alias("earliest"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("movies"),
        )
        .select(
            "period", F.coalesce("start", "earliest").alias("period_start"), "movies"
        )
    )


def estimate_popularity_quantiles(listings: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of finite popularity values per language."""
    quantiles = F.percentile_approx(
        "popularity", [percent / 100 for percent in PERCENTILES], _QUANTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(PERCENTILES)), "quantiles")
    return (
        listings.filter(is_finite(F.col("popularity")))
        .groupBy("original_language")
        .agg(F.count("*").alias("listings"), quantiles.alias("quantiles"))
        .select("*", F.explode(percentile_map).alias("percent", "popularity"))
        .select("original_language", "percent", "listings", "popularity")
    )


def find_heavy_hitters(listings: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find the ids, titles and release dates whose estimated share of all rows is at least ``min_share``.

    The default is midway between 0.4% and 0.5%, with a margin to each that exceeds the sketch's error bound.
    """
    # Upper bound on the number of values that can reach min_share, plus one slot for null.
    top_k = int(1 / min_share) + 2
    unpivoted = listings.select(
        *[F.col(name).cast("string") for name in HEAVY_HITTER_FIELDS]
    ).unpivot([], None, "field", "value")
    max_items_tracked = F.lit(_TRACKED_VALUES)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), max_items_tracked
    )
    partial_sketches = (
        unpivoted.withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("field", "group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    return (
        partial_sketches.groupBy("field")
        .agg(
            F.call_function("approx_top_k_estimate", merged, F.lit(top_k)).alias("top"),
            F.sum("rows").alias("rows"),
        )
        .select("field", "rows", F.inline("top").alias("value", "listings"))
        .filter(
            F.col("value").isNotNull()
            & (F.col("listings") >= min_share * F.col("rows"))
        )
        .drop("rows")
    )
