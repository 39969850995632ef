"""Entry points that run each batch job on the tables in a data folder.

The data folder is never modified: each job works in a new folder under the scratch root, where the
``landing_files`` table is restored to files if the job needs them. Results are read back from the job's output.
"""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagereel.functions.page_files import file_timestamp, kind_folder
from pagereel.operators.flatten import flatten_pages
from pagereel.operators.history import reverted_changes
from pagereel.operators.profile import profile_missing_values
from pagereel.plans import curate, daily, ingest, landing, listings, publish, releases
from pagereel.reports import views
from pagereel.schemas import CURATED, KINDS, PUBLISHED, RECORD
from pagereel.scratch import create_work_folder
from pagereel.sinks.csv import export_csv_folder
from pagereel.sinks.files import audit_moves, copy_folder, move_folder
from pagereel.sinks.named import create_database
from pagereel.sinks.versioned import VersionedTable
from pagereel.sources.files import describe_folder
from pagereel.sources.landing import landed_path, read_pages
from pagereel.sources.tables import read_table_parallel, read_table, table_path
from pagereel.storage import Location

RUN_TIME = datetime(2024, 3, 1, 23, 40)


def _restore_landing_area(spark: SparkSession, data_dir: str) -> Location:
    files = read_table_parallel(spark, data_dir, "landing_files")
    return landing.restore_landing(files, create_work_folder(spark, "landing"))


def _restore_movie_files(spark: SparkSession, data_dir: str) -> Location:
    return _restore_landing_area(spark, data_dir) / kind_folder("movie")


def _curate_movie_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return curate.curate_landing(
        spark,
        _restore_movie_files(spark, data_dir),
        genres=read_table(spark, data_dir, "genres"),
    )


def _create_published_copy(
    spark: SparkSession, data_dir: str, folder: Location | None = None
) -> VersionedTable:
    table = publish.published_table(
        spark, folder or create_work_folder(spark, "published")
    )
    table.adopt(table_path(data_dir, "published_movies"), PUBLISHED)
    return table


def discover_pull_to_landing(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Pull the movies released on the run date or the day before; return one row per landed record."""
    catalog = read_table(spark, data_dir, "catalog_movies")
    folder = ingest.pull(spark, catalog, create_work_folder(spark, "landing"), run_time)
    records = flatten_pages(read_pages(spark, folder))
    return records.select(
        "file_path", "page", "slot", "total_pages", "total_results", *RECORD.names
    )


def backfill_daily_pulls(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 3, 25),
    last_day: date = date(2024, 3, 31),
) -> DataFrame:
    """Backfill the daily pulls for a date range; return one row per day and landed movie."""
    catalog = read_table(spark, data_dir, "catalog_movies")
    folder = ingest.backfill(
        spark, catalog, create_work_folder(spark, "landing"), first_day, last_day
    )
    pages = read_pages(spark, folder).withColumn(
        "run_day", F.to_date(file_timestamp(F.col("file_path")))
    )
    return flatten_pages(pages).select(
        "run_day", "id", "release_date", "page", "total_pages", "total_results"
    )


def paginate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full catalogue as pages, most popular first; return one row per page with its ids."""
    pages = ingest.export_pages(
        read_table(spark, data_dir, "catalog_movies"),
        create_work_folder(spark, "export") / "pages",
    )
    return pages.select(
        "page", F.col("results.id").alias("ids"), "total_pages", "total_results"
    )


def landing_move_to_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the movie files and then the TV files into one container; return one row per file with its outcome."""
    landing_dir = _restore_landing_area(spark, data_dir)

    def move_to_container(kind: str) -> DataFrame:
        source = landing_dir / kind_folder(kind)
        container = landing_dir / "data"
        files = audit_moves(move_folder(spark, source, container), source, container)
        return files.select(landed_path(source, F.col("name")).alias("file_path"), "*")

    return reduce(
        DataFrame.unionByName, map(move_to_container, KINDS)
    ).withColumnRenamed("name", "blob_name")


def folder_copy_to_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the movie files into a new container; return one row per file in the container."""
    container = create_work_folder(spark, "storage") / "newcontainer"
    copy_folder(spark, _restore_movie_files(spark, data_dir), container)
    return describe_folder(spark, container).withColumnRenamed("name", "blob_name")


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all landed files and quarantine the invalid ones; return one row per file with its status."""
    landing_dir = _restore_landing_area(spark, data_dir)
    validated_files = landing.triage(
        spark,
        [landing_dir / kind_folder(kind) for kind in KINDS],
        landing_dir / "intake",
    )
    record_count = F.when(
        F.col("page").isNotNull(), F.coalesce(F.array_size("results"), F.lit(0))
    )
    return validated_files.select("file_path", "status", record_count.alias("records"))


def landing_to_page_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the movie files into a nested table partitioned by fetch day; return one row per stored page."""
    pages = landing.compact_pages(
        spark, _restore_movie_files(spark, data_dir), create_work_folder(spark, "pages")
    )
    array_columns = F.col("results.id").alias("ids"), F.col(
        "results.vote_average"
    ).alias("vote_averages")
    return pages.select(
        "file_path",
        "fetched_at",
        "fetch_day",
        "page",
        "total_pages",
        "total_results",
        *array_columns,
    )


def unify_movie_and_tv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed movies and TV shows into one table of titles."""
    landing_dir = _restore_landing_area(spark, data_dir)
    return landing.load_titles(
        spark, landing_dir, landing_dir / "titles", landing_dir / "intake"
    )


def curate_landing_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the movie files into a named table."""
    table_name = (
        f"{create_database(spark, create_work_folder(spark, 'curated'))}.movies"
    )
    genres = read_table(spark, data_dir, "genres")
    return curate.curate_to_table(
        spark, _restore_movie_files(spark, data_dir), table_name, genres=genres
    )


def curate_landing_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the movie files into a single CSV file."""
    csv_file = create_work_folder(spark, "export") / "curated-movies.csv"
    folder = _restore_movie_files(spark, data_dir)
    genres = read_table(spark, data_dir, "genres")
    return curate.curate_to_csv(
        spark,
        folder,
        csv_file,
        genres=genres,
        intake=landing.default_intake_folder(folder),
    )


def curate_landing_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the TV files; return one row per show, using the movie column names."""
    folder = _restore_landing_area(spark, data_dir) / kind_folder("tv")
    genres = read_table(spark, data_dir, "genres")
    return curate.curate_landing(spark, folder, genres=genres, kind="tv")


def curate_landing_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the movie files and count each column's missing values."""
    return profile_missing_values(_curate_movie_files(spark, data_dir))


def curate_landing_genre_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the movie files and count the movies per genre label, with a grand total."""
    return views.genre_rollup(
        spark, views.register_temp_view(_curate_movie_files(spark, data_dir))
    )


def daily_run_end_to_end(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily pipeline against a copy of the published table; return the full updated table."""
    work_dir = create_work_folder(spark, "daily")
    _create_published_copy(spark, data_dir, daily.published_folder(work_dir))
    catalog = read_table(spark, data_dir, "catalog_movies")
    genres = read_table(spark, data_dir, "genres")
    return daily.daily_run(spark, catalog, work_dir, run_time, genres=genres).select(
        *CURATED.names, "fetched_at"
    )


def upsert_published_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all listings into a copy of the published table; return every row with its merge action."""
    merged = publish.upsert_listings(
        _create_published_copy(spark, data_dir),
        read_table(spark, data_dir, "movie_listings"),
        read_table(spark, data_dir, "genres"),
        aside=create_work_folder(spark, "without-id"),
    )
    return merged.select(*CURATED.names, "fetched_at", "action")


def purge_withdrawn_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge a copy of the published table; return every movie originally in it, with its outcome."""
    table = _create_published_copy(spark, data_dir)
    catalog = read_table(spark, data_dir, "catalog_movies")
    purged = publish.purge_withdrawn(
        table, catalog, create_work_folder(spark, "purged")
    )
    retained = table.read().withColumn("reason", F.lit("kept"))
    return retained.unionByName(purged).select(
        "id", "title", F.col("reason").alias("outcome")
    )


def relabel_published_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the genre labels in a copy of the published table; return every movie's old and new label."""
    return publish.relabel_genres(
        _create_published_copy(spark, data_dir), read_table(spark, data_dir, "genres")
    )


def refresh_release_window(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 29),
    last_day: date = date(2024, 3, 1),
) -> DataFrame:
    """Write the published movies partitioned by release month and refresh one date window from the catalogue."""
    output_path = create_work_folder(spark, "releases") / "by-month"
    releases.store_by_month(
        read_table(spark, data_dir, "published_movies"), output_path
    )
    return releases.refresh_window(
        read_table(spark, data_dir, "catalog_movies"), output_path, first_day, last_day
    )


def copy_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the published movies into three named tables; return one row of control totals per table."""
    database = create_database(spark, create_work_folder(spark, "shared"))
    external_dir = create_work_folder(spark, "external") / "movies"
    copies = publish.publish_table_copies(
        read_table(spark, data_dir, "published_movies"), database, external_dir
    )
    control_totals = (
        F.count("*").alias("movies"),
        F.count("title").alias("titled"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    summaries = [
        df.agg(F.lit(variant).alias("variant"), *control_totals)
        for variant, df in copies.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def import_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the published table as CSV and load it back into a typed table."""
    folder = create_work_folder(spark, "import")
    export_csv_folder(
        read_table(spark, data_dir, "published_movies"), folder / "export"
    )
    return curate.import_csv(spark, folder / "export", folder / "typed")


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the listings; return one row per quarantined listing with its validation errors."""
    _, quarantined = listings.split_by_validity(
        read_table(spark, data_dir, "movie_listings"),
        read_table(spark, data_dir, "genres"),
        create_work_folder(spark, "validated") / "listings",
    )
    return quarantined.select("listing_id", "id", "faults")


def movie_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change history of each movie's title, release date, poster and genres."""
    output_path = create_work_folder(spark, "history") / "versions"
    return listings.store_change_history(
        read_table(spark, data_dir, "movie_listings"), output_path
    )


def reverted_movie_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change history; return one row per version that only reverts the previous change."""
    return reverted_changes(movie_change_history(spark, data_dir))
