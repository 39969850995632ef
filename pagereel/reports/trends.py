"""Day-over-day trend reports on the listings.

Listings are pre-aggregated to one row per movie and day, so the row count per movie or window partition
is bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagereel.functions.dates import parse_date, seconds_between
from pagereel.functions.numbers import is_finite
from pagereel.functions.text import is_non_empty
from pagereel.operators.latest import LISTING_ORDER
from pagereel.operators.median import lower_median
from pagereel.operators.ranking import top_n_per_group
from pagereel.schemas import PAGE_SIZE
from pagereel.scratch import materialize


def _with_fetch_day(listings: DataFrame) -> DataFrame:
    return listings.filter(F.col("id").isNotNull()).withColumn(
        "fetch_day", F.to_date("fetched_at")
    )


def daily_new_movies(listings: DataFrame) -> DataFrame:
    """For each fetch day, count new movies and movies that were also fetched the previous day."""
    previous_fetch_day = F.lag("fetch_day").over(
        Window.partitionBy("id").orderBy("fetch_day")
    )
    cumulative_window = Window.partitionBy(F.lit(0)).orderBy("fetch_day")
    return (
        _with_fetch_day(listings)
        .groupBy("id", "fetch_day")
        .agg(F.count_distinct("listing_id").alias("listings"))
        .withColumn("pause", F.datediff("fetch_day", previous_fetch_day))
        .groupBy("fetch_day")
        .agg(
            F.sum("listings").alias("listings"),
            F.count("*").alias("movies"),
            F.count_if(F.col("pause").isNull()).alias("new_movies"),
            F.count_if(F.col("pause") == 1).alias("carried_over"),
        )
        .withColumn("known_movies", F.sum("new_movies").over(cumulative_window))
    )


def popularity_movers(listings: DataFrame, places: int = PAGE_SIZE) -> DataFrame:
    """Return the top movies per fetch day by day-over-day popularity gain, using each day's latest value."""
    movie_window = Window.partitionBy("id").orderBy("fetch_day")
    is_consecutive_day = (
        F.datediff("fetch_day", F.lag("fetch_day").over(movie_window)) == 1
    )
    gains = (
        _with_fetch_day(listings)
        .filter(is_finite(F.col("popularity")))
        .groupBy("id", "fetch_day")
        .agg(F.max_by("popularity", F.struct(*LISTING_ORDER)).alias("popularity"))
        .withColumn(
            "previous_popularity",
            F.when(is_consecutive_day, F.lag("popularity").over(movie_window)),
        )
        .withColumn("gain", F.col("popularity") - F.col("previous_popularity"))
        .filter(F.col("gain") > 0)
    )
    ranked = top_n_per_group(gains, ["fetch_day"], [F.desc("gain"), "id"], places)
    return ranked.select(
        "fetch_day", "place", "id", "popularity", "previous_popularity", "gain"
    )


def poster_arrival_lag(listings: DataFrame) -> DataFrame:
    """For movies first listed without a poster, report how many later received one and the lag, per language."""
    has_poster = is_non_empty(F.col("poster_path"))
    first_listing = F.min(
        F.struct(*LISTING_ORDER, has_poster.alias("has_poster"), "original_language")
    )
    lag_counts = materialize(
        listings.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            first_listing.alias("first"),
            F.min(F.when(has_poster, F.col("fetched_at"))).alias("poster_at"),
        )
        .filter(~F.col("first.has_poster"))
        .groupBy(
            "first.original_language",
            seconds_between(F.col("first.fetched_at"), F.col("poster_at")).alias("lag"),
        )
        .count()
    )
    totals = lag_counts.groupBy("original_language").agg(
        F.sum("count").alias("movies"),
        F.sum(F.when(F.col("lag").isNotNull(), F.col("count")).otherwise(0)).alias(
            "filled"
        ),
        F.max("lag").alias("max_lag_seconds"),
    )
    medians = lower_median(lag_counts, "original_language", "lag", "count").toDF(
        "language", "median_lag_seconds"
    )
    return totals.join(
        medians, F.col("original_language").eqNullSafe(F.col("language")), "left"
    ).select(
        "original_language", "movies", "filled", "median_lag_seconds", "max_lag_seconds"
    )


def lookback_yield(listings: DataFrame) -> DataFrame:
    """Compute the distribution of days from release to first listing, for tuning the pull lookback period.

    Each ``delay_days`` row has the number of movies first listed at that age and ``caught_share``, the cumulative
    share a pull with that lookback would have captured on that day. Undated and unreleased movies are excluded.
    """
    release_day = parse_date(F.min_by("release_date", F.struct(*LISTING_ORDER)))
    global_window = Window.partitionBy(F.lit(0))
    cumulative_movies = F.sum("movies").over(global_window.orderBy("delay_days"))
    return (
        _with_fetch_day(listings)
        .groupBy("id")
        .agg(F.datediff(F.min("fetch_day"), release_day).alias("delay_days"))
        .filter(F.col("delay_days") >= 0)
        .groupBy("delay_days")
        .agg(F.count("*").alias("movies"))
        .withColumn(
            "caught_share", cumulative_movies / F.sum("movies").over(global_window)
        )
    )
