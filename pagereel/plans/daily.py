"""The scheduled pipeline from source to published table: pull, land, upload, curate, merge and export."""

from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from pagereel.functions.page_files import stamp_text
from pagereel.operators.curate import IMAGE_PREFIX, curate_pages
from pagereel.operators.genres import GenreLookup
from pagereel.plans.ingest import Catalog, pull, read_pulled_page_names
from pagereel.plans.landing import triage_files
from pagereel.plans.publish import merge_increment, published_table
from pagereel.schemas import PAGE_SCHEMA_BY_KIND
from pagereel.sinks.csv import export_csv_folder
from pagereel.sinks.files import hand_over
from pagereel.sources.files import read_named_files
from pagereel.sources.genres import standard_genres
from pagereel.sources.landing import to_page_files, select_valid_pages
from pagereel.storage import AnyPath, Location

_LATEST = "LATEST"


def published_folder(home: AnyPath, kind: str = "movie") -> Location:
    """Return the location of the published table. TV shows have a separate table, as their ids overlap movie ids."""
    return Location(home) / f"published/{kind}"


def latest_export(home: AnyPath, kind: str = "movie") -> Location:
    """Return the folder of CSV files exported by the last completed run."""
    exports_dir = Location(home) / f"exports/{kind}"
    return exports_dir / (exports_dir / _LATEST).read_bytes().decode()


def daily_run(
    spark: SparkSession,
    catalog: Catalog,
    home: AnyPath,
    run_time: datetime,
    delay_days: int = 1,
    kind: str = "movie",
    language: str | None = "en",
    container: AnyPath = "data",
    local_only: bool = False,
    genres: DataFrame | None = None,
    image_prefix: str = IMAGE_PREFIX,
) -> DataFrame | None:
    """Run the pipeline once under the root folder ``home`` and return the published table.

    Pages land in ``raw/{kind}`` and are moved to ``container``, which is a folder name under ``home`` or any path
    or URI. The table is stored in ``published/{kind}``. Each run exports it to a new folder of CSV files in
    ``exports/{kind}``, and then writes that folder's name to the ``LATEST`` pointer file there. With
    ``local_only`` the run stops after landing and returns None.

    Every stage is idempotent, so an interrupted or local-only run can be completed by rerunning it with
    the same run time. A run scans the catalog once, reads only its own pages regardless of how many the
    container holds, and rewrites only the parts of the table that it changes.
    """
    home = Location(home)
    landing_dir = pull(spark, catalog, home, run_time, delay_days, kind, language)
    if local_only:
        return None

    container = Location(container) if "/" in str(container) else home / str(container)
    _reserve_page_names(home, container, run_time, kind)
    page_names = read_pulled_page_names(spark, home, run_time, kind)
    hand_over(page_names, landing_dir, container)

    files = to_page_files(read_named_files(page_names, container), container)
    pages = select_valid_pages(
        triage_files(files, home / "intake", PAGE_SCHEMA_BY_KIND[kind])
    )
    lookup = GenreLookup(standard_genres(spark) if genres is None else genres)
    table = published_table(spark, published_folder(home, kind))
    merge_increment(
        table, curate_pages(pages, lookup, image_prefix, keep=["fetched_at"], kind=kind)
    )

    published = table.read()
    export_dir = home / f"exports/{kind}/v{table.version}"
    export_csv_folder(published, export_dir)
    (export_dir.parent / _LATEST).write_bytes(export_dir.name.encode())
    return published


def _reserve_page_names(
    home: Location, container: Location, run_time: datetime, kind: str
) -> None:
    """Reserve a run's page file names in the container for the given ``kind``.

    File names do not include the kind, so a movie run and a TV run with the same run time would collide.
    """
    marker_file = (
        home
        / f"_pulls/containers/{quote(str(container), safe='')}/{stamp_text(run_time)}"
    )
    if not marker_file.exists():
        marker_file.parent.make_folder()
        marker_file.write_bytes(kind.encode())
    if marker_file.read_bytes().decode() != kind:
        raise FileExistsError(
            f"{container} holds another kind's run of {run_time}; use a container per kind."
        )
