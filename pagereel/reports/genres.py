"""Reports on genres and genre combinations. A movie's genres are its distinct genre ids found in the lookup."""

from datetime import date, timedelta

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagereel.functions.dates import is_date_between, parse_date, parse_year_month
from pagereel.functions.numbers import is_finite, is_valid_popularity, is_valid_rating
from pagereel.functions.text import format_list
from pagereel.operators.genres import GenreLookup
from pagereel.operators.ranking import top_n_per_group
from pagereel.operators.search import is_listed
from pagereel.schemas import PAGE_SIZE
from pagereel.scratch import materialize

_DAYS_PER_WEEK = 7


def find_unknown_genre_ids(listings: DataFrame, lookup: GenreLookup) -> DataFrame:
    """Return occurrence statistics for genre ids missing from the lookup, which are dropped during labelling."""
    exploded = lookup.named(listings.withColumn("genre_id", F.explode("genre_ids")))
    return (
        exploded.filter(F.col("genre_id").isNotNull() & F.col("category").isNull())
        .groupBy("genre_id")
        .agg(
            F.count_distinct("listing_id").alias("listings"),
            F.count_distinct("id").alias("movies"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def month_stats(catalog: DataFrame, lookup: GenreLookup) -> DataFrame:
    """Aggregate release count, mean popularity, votes and vote-weighted rating by genre and release month."""
    popularity = F.col("popularity")
    rating = F.col("vote_average")
    valid_votes = F.when(
        (F.col("vote_count") > 0) & is_valid_rating(rating), F.col("vote_count")
    )
    movies = catalog.withColumn(
        "release_month", parse_year_month(F.col("release_date"))
    ).dropna(subset="release_month")
    stats = (
        lookup.per_genre(movies)
        .groupBy("genre_id", "release_month")
        .agg(
            F.count("*").alias("movies"),
            F.avg(F.when(is_valid_popularity(popularity), popularity)).alias(
                "mean_popularity"
            ),
            F.coalesce(F.sum(valid_votes), F.lit(0)).alias("votes"),
            (F.sum(rating * valid_votes) / F.sum(valid_votes)).alias("rating"),
        )
    )
    return lookup.named(stats).select(
        "genre_id", "release_month", "category", *stats.columns[2:]
    )


def top_movies(
    catalog: DataFrame, lookup: GenreLookup, places: int = PAGE_SIZE
) -> DataFrame:
    """Return the top ``places`` listed movies in each genre by popularity."""
    movie_genres = lookup.per_genre(
        catalog.filter(is_listed() & is_finite(F.col("popularity")))
    )
    ranked = top_n_per_group(
        movie_genres, ["genre_id"], [F.desc("popularity"), "id"], places
    )
    return lookup.named(ranked).select(
        "genre_id", "place", "category", "id", "title", "popularity"
    )


def release_calendar(
    catalog: DataFrame, lookup: GenreLookup, first_day: date, last_day: date
) -> DataFrame:
    """Count releases for every genre and day in the date range, with a trailing 7-day total."""
    lookback_start = first_day - timedelta(days=_DAYS_PER_WEEK - 1)
    releases = lookup.per_genre(
        catalog.filter(is_date_between(F.col("release_date"), lookback_start, last_day))
    )
    counts = releases.groupBy(
        "genre_id", parse_date(F.col("release_date")).alias("release_day")
    ).count()
    date_spine = lookup.table.withColumn(
        "release_day", F.explode(F.sequence(F.lit(lookback_start), F.lit(last_day)))
    )
    rolling_window = (
        Window.partitionBy("genre_id")
        .orderBy("release_day")
        .rowsBetween(1 - _DAYS_PER_WEEK, 0)
    )
    return (
        date_spine.join(counts, ["genre_id", "release_day"], "left")
        .select(
            "genre_id",
            "release_day",
            "category",
            F.coalesce("count", F.lit(0)).alias("releases"),
        )
        .withColumn("releases_7d", F.sum("releases").over(rolling_window))
        .filter(F.col("release_day") >= first_day)
    )


def _count_genre_sets(catalog: DataFrame, lookup: GenreLookup) -> tuple[DataFrame, int]:
    """Return the ``movies`` count for each distinct non-empty genre set, and the total across all sets.

    This is the only scan of the catalogue. The number of sets is bounded by the lookup, not by data volume.
    """
    set_counts = (
        lookup.with_genres(catalog).groupBy("genres").agg(F.count("*").alias("movies"))
    )
    genre_sets = materialize(set_counts).filter(F.size("genres") > 0)
    return genre_sets, genre_sets.agg(F.sum("movies")).first()[0] or 0


def pair_lift(catalog: DataFrame, lookup: GenreLookup) -> DataFrame:
    """Compute lift (observed over expected co-occurrence) for each pair of genres that share a movie."""
    genre_sets, total_movies = _count_genre_sets(catalog, lookup)
    pairs = (
        genre_sets.withColumn("genre_a", F.explode("genres"))
        .withColumn(
            "genre_b",
            F.explode(F.filter("genres", lambda genre: genre >= F.col("genre_a"))),
        )
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("movies").alias("movies"))
    )
    # A genre's self-pair holds its total movie count, which is also the maximum over all of its pairs.
    count_a, count_b = (
        F.max("movies").over(Window.partitionBy(genre_col))
        for genre_col in ("genre_a", "genre_b")
    )
    with_lift = pairs.withColumn(
        "lift",
        F.col("movies") * float(total_movies) / (count_a.cast("double") * count_b),
    )
    labelled = lookup.named(
        lookup.named(with_lift, "genre_a", "category_a"), "genre_b", "category_b"
    )
    distinct_pairs = labelled.filter(F.col("genre_a") < F.col("genre_b"))
    return distinct_pairs.select(
        "genre_a", "genre_b", "category_a", "category_b", "movies", "lift"
    )


def find_frequent_itemsets(
    catalog: DataFrame, lookup: GenreLookup, one_in: int = 1000
) -> DataFrame:
    """Find genre sets of any size with support of at least ``1 / one_in`` among movies that have genres."""
    transactions = materialize(
        lookup.with_genres(catalog).select("genres").filter(F.size("genres") > 0)
    )
    total_movies = transactions.count()
    min_count = max(-(-total_movies // one_in), 1)
    fp_growth = FPGrowth(
        itemsCol="genres", minSupport=(min_count - 0.5) / max(total_movies, 1)
    )
    itemsets = fp_growth.fit(transactions).freqItemsets.withColumnRenamed(
        "freq", "movies"
    )
    return itemsets.select(
        format_list(F.sort_array("items")).alias("genre_ids"),
        F.size("items").alias("size"),
        "movies",
        F.try_divide("movies", F.lit(total_movies)).alias("share"),
    )
