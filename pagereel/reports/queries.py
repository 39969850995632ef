"""Entry points that run each report against the tables in a data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pagereel.operators.genres import GenreLookup
from pagereel.operators.profile import column_types, count_missing_by_reason
from pagereel.reports import (
    catalog,
    coverage,
    duplicates,
    genres,
    landing,
    movies,
    pulls,
    sketches,
    trends,
    views,
)
from pagereel.schemas import CURATED, PAGE_SIZE
from pagereel.scratch import create_work_folder
from pagereel.sinks.parquet import store
from pagereel.sources.tables import read_table_parallel, read_table, table_path

FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2024, 3, 31)


def _load_catalog_and_lookup(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, GenreLookup]:
    return read_table(spark, data_dir, "catalog_movies"), GenreLookup(
        read_table(spark, data_dir, "genres")
    )


def _register_published_view(spark: SparkSession, data_dir: str) -> str:
    return views.register_temp_view(
        read_table(spark, data_dir, "published_movies"), "published"
    )


def duplicate_original_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find original titles shared by more than one published movie."""
    return views.duplicate_titles(spark, _register_published_view(spark, data_dir))


def title_lookup(
    spark: SparkSession, data_dir: str, title: str = "Untitled"
) -> DataFrame:
    """Return the published movies with the given original title."""
    return views.movies_with_title(
        spark, _register_published_view(spark, data_dir), title
    ).select(CURATED.names)


def published_genre_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published movies per genre label, with a grand total."""
    return views.genre_rollup(spark, _register_published_view(spark, data_dir))


def distinct_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ids in the delivered pages, including null if any page or record has no id."""
    return pulls.delivered_ids(read_table(spark, data_dir, "movie_pages"))


def published_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published table's column types as stored in its Parquet files."""
    return column_types(spark.read.parquet(table_path(data_dir, "published_movies")))


def missing_values_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each published column by reason, including placeholder values."""
    return count_missing_by_reason(
        read_table(spark, data_dir, "published_movies").select(CURATED.names)
    )


def repeated_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing files that duplicate the content of an earlier file."""
    return landing.find_duplicate_files(read_table(spark, data_dir, "landing_files"))


def landing_daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landing area's daily volume and upload lag."""
    return landing.daily_inventory(read_table(spark, data_dir, "landing_files"))


def pull_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pull's received counts with its reported totals."""
    return pulls.completeness(read_table(spark, data_dir, "movie_pages"))


def missing_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges that each pull needs to refetch."""
    return pulls.missing_page_ranges(read_table(spark, data_dir, "movie_pages"))


def pagination_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies that appear on multiple pages of the same pull."""
    return pulls.pagination_drift(read_table(spark, data_dir, "movie_listings"))


def pull_filter_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings that violate their pull's request filters."""
    runs = read_table(spark, data_dir, "pull_runs")
    return pulls.count_filter_violations(
        read_table(spark, data_dir, "movie_listings"), runs
    )


def pull_expected_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie pull's expected totals if replayed against the current catalogue."""
    runs = read_table(spark, data_dir, "pull_runs")
    return coverage.expected_totals(runs, read_table(spark, data_dir, "catalog_movies"))


def release_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Find release date ranges not covered by any pull."""
    runs = read_table(spark, data_dir, "pull_runs")
    return coverage.coverage_gaps(
        runs, read_table(spark, data_dir, "catalog_movies"), first_day, last_day
    )


def latest_listing_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest listing for each movie."""
    return movies.latest_listings(read_table(spark, data_dir, "movie_listings"))


def best_known_movie_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a golden record for each movie from the latest valid value of each field."""
    return movies.build_golden_records(read_table(spark, data_dir, "movie_listings"))


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old_time: datetime = datetime(2024, 2, 1),
    new_time: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Return movies added or changed between two point-in-time snapshots of the listings."""
    return movies.snapshot_diff(
        read_table(spark, data_dir, "movie_listings"), old_time, new_time
    )


def dedup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts between listings of the same movie for each field."""
    return movies.field_conflicts(read_table(spark, data_dir, "movie_listings"))


def image_link_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct image URL in the listing history."""
    return movies.image_manifest(read_table(spark, data_dir, "movie_listings"))


def votes_after_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's opening-week and current vote counts."""
    listings = read_table(spark, data_dir, "movie_listings")
    return movies.votes_after_release(
        read_table(spark, data_dir, "catalog_movies"), listings
    )


def daily_new_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new movies ingested each day."""
    return trends.daily_new_movies(read_table(spark, data_dir, "movie_listings"))


def daily_popularity_movers(
    spark: SparkSession, data_dir: str, places: int = PAGE_SIZE
) -> DataFrame:
    """Return the movies with the largest popularity gains each day."""
    return trends.popularity_movers(
        read_table(spark, data_dir, "movie_listings"), places
    )


def poster_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag between a movie's first listing and its first poster."""
    return trends.poster_arrival_lag(read_table(spark, data_dir, "movie_listings"))


def lookback_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of movies that pulls would capture with each lookback period."""
    return trends.lookback_yield(read_table(spark, data_dir, "movie_listings"))


def catalog_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the published table and the catalogue."""
    published = read_table(spark, data_dir, "published_movies")
    return catalog.reconcile(read_table(spark, data_dir, "catalog_movies"), published)


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage of translated titles, overviews and artwork by language and year."""
    return catalog.translation_coverage(read_table(spark, data_dir, "catalog_movies"))


def language_genre_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published movies by language and genre label, with all subtotals."""
    return catalog.language_genre_cube(read_table(spark, data_dir, "published_movies"))


def unknown_genre_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find genre ids in the listings that are missing from the lookup."""
    lookup = GenreLookup(read_table(spark, data_dir, "genres"))
    return genres.find_unknown_genre_ids(
        read_table(spark, data_dir, "movie_listings"), lookup
    )


def genre_month_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate releases, popularity and rating by genre and month."""
    return genres.month_stats(*_load_catalog_and_lookup(spark, data_dir))


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, places: int = PAGE_SIZE
) -> DataFrame:
    """Return the most popular movies in each genre."""
    return genres.top_movies(*_load_catalog_and_lookup(spark, data_dir), places)


def release_calendar(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Count releases per genre and day, with a trailing 7-day total."""
    return genres.release_calendar(
        *_load_catalog_and_lookup(spark, data_dir), first_day, last_day
    )


def genre_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for each pair of co-occurring genres."""
    return genres.pair_lift(*_load_catalog_and_lookup(spark, data_dir))


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all genre combinations with at least 0.1% support."""
    return genres.find_frequent_itemsets(*_load_catalog_and_lookup(spark, data_dir))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that share a release date and differ by a single character."""
    return duplicates.near_duplicate_titles(
        read_table(spark, data_dir, "catalog_movies")
    )


def duplicate_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of ids that may refer to the same movie."""
    return duplicates.duplicate_clusters(read_table(spark, data_dir, "catalog_movies"))


def approx_distinct_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct movie counts from stored daily sketches."""
    daily_sketches = sketches.build_daily_sketches(
        read_table(spark, data_dir, "movie_listings")
    )
    return sketches.estimate_distinct_movies(
        store(daily_sketches, create_work_folder(spark, "sketches") / "daily")
    )


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate popularity quantiles per language."""
    return sketches.estimate_popularity_quantiles(
        read_table(spark, data_dir, "movie_listings")
    )


def approx_most_repeated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent ids, titles and release dates in the listings."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "movie_listings"))
