"""Queries that run each streaming job over all available input in a data directory and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from pagereel.functions.page_files import kind_folder
from pagereel.plans.landing import restore_landing
from pagereel.scratch import create_work_folder
from pagereel.sinks.versioned import VersionedTable
from pagereel.sources.tables import read_table_parallel
from pagereel.streaming import ingest
from pagereel.streaming.jobs import start_stream


def _run_until_caught_up(spark: SparkSession, job_name: str, data_dir: str) -> str:
    """Run a job from a fresh checkpoint over all available input and return its output path."""
    work_dir = create_work_folder(spark, job_name)
    start_stream(
        spark, job_name, data_dir, work_dir / "output", work_dir / "progress"
    ).awaitTermination()
    return str(work_dir / "output")


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and archive the landed movie files, at most about half per batch, and return the flattened records."""
    files = read_table_parallel(spark, data_dir, "landing_files")
    base_dir = restore_landing(files, create_work_folder(spark, "landing"))
    files_per_batch = min(ingest.FILES_PER_BATCH, files.count() // 2 + 1)
    paths = (
        base_dir / kind_folder("movie"),
        base_dir / "output",
        base_dir / "progress",
        base_dir / "archive",
    )
    return ingest.ingest_landing(spark, *paths, files_per_batch)


def stream_curate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one curated record per movie, from its first appearance in the page stream."""
    return VersionedTable(
        spark, _run_until_caught_up(spark, "curate_movies", data_dir)
    ).read()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings deduplicated by pull and movie."""
    return spark.read.parquet(_run_until_caught_up(spark, "drop_repeats", data_dir))


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each movie in the page stream."""
    return VersionedTable(
        spark, _run_until_caught_up(spark, "upsert_latest", data_dir)
    ).read()


def stream_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming genre rollup, excluding labels with only one movie."""
    return VersionedTable(
        spark, _run_until_caught_up(spark, "genre_counts", data_dir)
    ).read()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's listing sessions."""
    return VersionedTable(
        spark, _run_until_caught_up(spark, "listing_spells", data_dir)
    ).read()


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of rows, late arrivals and missing values per fetch hour."""
    return VersionedTable(
        spark, _run_until_caught_up(spark, "hourly_quality", data_dir)
    ).read()


def stream_pull_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's completion status and time."""
    return VersionedTable(
        spark, _run_until_caught_up(spark, "pull_progress", data_dir)
    ).read()


def stream_overdue_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull's status, flagged as overdue if no file landed within its first hour."""
    return VersionedTable(
        spark, _run_until_caught_up(spark, "overdue_pulls", data_dir)
    ).read()
