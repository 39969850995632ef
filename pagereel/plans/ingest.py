"""Ingestion: pull a date window from the catalogue and land it as one JSON file per page.

The catalogue is either a table of titles or the web service that serves them.

A pull is identified by its kind and run time. It writes its pages to a staging folder, writes a manifest,
and only then moves the pages into ``raw/{kind}``. On retry, a pull without a manifest has published nothing
and is rerun; one with a manifest only completes its move. Pages from different attempts therefore never mix,
even if the catalogue changed in between. Page names are stored in the staging folder to avoid folder listings.
"""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagereel.functions.page_files import kind_folder, page_file_name, stamp_text
from pagereel.operators.paging import page_to_json, paginate
from pagereel.operators.search import Search, popularity_order
from pagereel.schemas import TV_FIELD_NAMES
from pagereel.scratch import materialize
from pagereel.sinks.files import hand_over, write_files_lazily
from pagereel.sinks.parquet import read_parquet_folder
from pagereel.sources.service import CatalogService, fetch_pages
from pagereel.storage import AnyPath, Location

Catalog = DataFrame | CatalogService

DAILY_RUN_TIME = time(23, 40)
_PAGE_NAMES = "page-names"


def pull(
    spark: SparkSession,
    catalog: Catalog,
    landing: AnyPath,
    run_time: datetime,
    delay_days: int = 1,
    kind: str = "movie",
    language: str | None = "en",
) -> Location:
    """Ingest titles dated from ``delay_days`` before the run through the run date; land no files if none match.

    If ``catalog`` is a table, it must contain titles of the given kind. Returns the folder of the landed files.
    """
    return _land_pulls(
        spark,
        catalog,
        Location(landing),
        [run_time],
        kind,
        _build_search(kind, delay_days, language),
    )


def backfill(
    spark: SparkSession,
    catalog: Catalog,
    landing: AnyPath,
    first_day: date,
    last_day: date,
    delay_days: int = 1,
    kind: str = "movie",
    language: str | None = "en",
    days_per_pass: int = 7,
) -> Location:
    """Run the daily pull for every day in a date range, skipping completed days.

    Each pass over the catalogue covers ``days_per_pass`` days, so a failure loses at most that many days of work.
    """
    num_days = (last_day - first_day).days + 1
    run_times = [
        datetime.combine(first_day + timedelta(days=offset), DAILY_RUN_TIME)
        for offset in range(num_days)
    ]
    landing = Location(landing)
    search = _build_search(kind, delay_days, language)
    for start in range(0, num_days, days_per_pass):
        _land_pulls(
            spark,
            catalog,
            landing,
            run_times[start : start + days_per_pass],
            kind,
            search,
        )
    return landing / kind_folder(kind)


def export_pages(catalog: DataFrame, folder: AnyPath) -> DataFrame:
    """Export the full catalogue, most popular first, as one JSON page per line; return the pages read back."""
    pages = paginate(catalog, popularity_order())
    pages.select(page_to_json()).write.text(str(folder))
    return catalog.sparkSession.read.schema(pages.schema).json(str(folder))


def _build_search(kind: str, delay_days: int, language: str | None) -> Search:
    date_column = TV_FIELD_NAMES["release_date"] if kind == "tv" else "release_date"
    return Search(delay_days, language, date_column=date_column)


def _land_pulls(
    spark: SparkSession,
    catalog: Catalog,
    landing: Location,
    run_times: Sequence[datetime],
    kind: str,
    search: Search,
) -> Location:
    """Stage and land a batch of pulls. Each run time must fall on a different day."""
    target = landing / kind_folder(kind)
    manifest_dir = _manifest_folder(landing, kind)

    if pending_runs := [
        run_time
        for run_time in run_times
        if not (manifest_dir / stamp_text(run_time)).exists()
    ]:
        if isinstance(catalog, CatalogService):
            pages = _fetch_pages_from_service(
                spark, catalog, pending_runs, kind, search
            )
        else:
            pages = _build_pages_from_table(catalog, pending_runs, search)
        staging = manifest_dir.new_folder("staging")
        page_files = pages.withColumn(
            "file_path", page_file_name(F.col("stamp"), F.col("page"))
        )
        write_files_lazily(page_files, staging).toDF("name").write.parquet(
            str(staging / _PAGE_NAMES)
        )
        _write_receipts(staging, pending_runs)

    stamps_by_staging = defaultdict(list)
    for stamp in map(stamp_text, run_times):
        stamps_by_staging[(manifest_dir / stamp).read_bytes().decode()].append(stamp)
    for name, stamps in stamps_by_staging.items():
        hand_over(
            _list_staged_names(spark, manifest_dir / name, stamps),
            manifest_dir / name,
            target,
        )
    return target


def read_pulled_page_names(
    spark: SparkSession, landing: Location, run_time: datetime, kind: str
) -> DataFrame:
    """Return the file ``name`` of each page of a completed pull, even if the files have since been moved."""
    manifest_dir = _manifest_folder(landing, kind)
    stamp = stamp_text(run_time)
    return _list_staged_names(
        spark, manifest_dir / (manifest_dir / stamp).read_bytes().decode(), [stamp]
    )


def _manifest_folder(landing: Location, kind: str) -> Location:
    return landing / f"_pulls/{kind}"


def _list_staged_names(
    spark: SparkSession, staging: Location, stamps: list[str]
) -> DataFrame:
    names = read_parquet_folder(spark, staging / _PAGE_NAMES, "name string")
    return names.filter(F.substring_index("name", "_", 2).isin(stamps))


def _write_receipts(staging: Location, run_times: Sequence[datetime]) -> None:
    """Write one manifest per pull next to the staging folder, recording that all its pages are staged there."""
    for run_time in run_times:
        (staging.parent / stamp_text(run_time)).write_bytes(staging.name.encode())


def _build_pages_from_table(
    catalog: DataFrame, run_times: Sequence[datetime], search: Search
) -> DataFrame:
    """Build ``stamp``, ``page`` and ``body`` for all pulls in one scan. A title appears in every matching window."""
    runs = F.array(
        *[
            F.struct(
                F.lit(ts.date()).alias("day"), F.lit(stamp_text(ts)).alias("stamp")
            )
            for ts in run_times
        ]
    )
    release_date = F.col(search.date_column).try_cast("date")
    matching_runs = F.filter(
        runs,
        lambda run: F.datediff(run["day"], release_date).between(0, search.delay_days),
    )
    titles = materialize(
        search.matches(catalog, min(run_times).date(), max(run_times).date())
    )
    pages = paginate(
        titles.withColumn("stamp", F.explode(matching_runs["stamp"])),
        [F.col("id")],
        ["stamp"],
    )
    return pages.select("stamp", "page", page_to_json().alias("body"))


def _fetch_pages_from_service(
    spark: SparkSession,
    service: CatalogService,
    run_times: Sequence[datetime],
    kind: str,
    search: Search,
) -> DataFrame:
    """Fetch every page of each pull from the service, as ``stamp``, ``page`` and ``body``."""

    def fetch_run_pages(run_time: datetime) -> DataFrame:
        pages = fetch_pages(spark, service, kind, search, run_time.date())
        return pages.select(F.lit(stamp_text(run_time)).alias("stamp"), "page", "body")

    return reduce(DataFrame.union, map(fetch_run_pages, run_times))
