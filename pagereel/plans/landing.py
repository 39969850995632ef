"""Load landed files: validate and quarantine them, compact them into a page table, and unify movies and TV."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagereel.functions.page_files import file_timestamp, kind_folder
from pagereel.operators.curate import unify_titles
from pagereel.schemas import KINDS, MOVIE_OR_TV_PAGE, PAGE
from pagereel.session import small_file_scan_conf
from pagereel.sinks.files import write_files
from pagereel.sinks.parquet import (
    read_parquet_folder,
    replace_partitions,
    store,
    store_with_quarantine,
)
from pagereel.sources.landing import (
    PAGE_FILE_GLOB,
    STATUS_OK,
    validate_files,
    read_page_files,
    select_valid_pages,
)
from pagereel.storage import AnyPath, Location

log = logging.getLogger(__name__)


def restore_landing(files: DataFrame, landing: AnyPath) -> Location:
    """Restore the files of a landing area from a table of ``file_path`` and ``body``."""
    landing = Location(landing)
    for kind in KINDS:
        (landing / kind_folder(kind)).make_folder()
    write_files(files, landing)
    return landing


def default_intake_folder(path: AnyPath) -> Location:
    """Return the default folder for a job's accepted pages and quarantined files: ``{path}.intake``."""
    return Location(f"{Location(path)}.intake")


def triage(
    spark: SparkSession,
    folders: Sequence[AnyPath],
    intake: AnyPath,
    schema: StructType = PAGE,
    pattern: str = PAGE_FILE_GLOB,
) -> DataFrame:
    """List each folder once and validate its page files with ``triage_files``."""
    files = reduce(
        DataFrame.unionByName,
        [read_page_files(spark, folder, pattern) for folder in folders],
    )
    return triage_files(files, intake, schema)


def triage_files(
    files: DataFrame, intake: AnyPath, schema: StructType = PAGE
) -> DataFrame:
    """Validate each page file once, then write and return the results. See ``validate_files`` for the columns.

    Each run creates a new folder in ``intake``. A single write puts parsed pages in the ``outcome=accepted``
    partition and all other files in ``outcome=quarantined``. Downstream steps read that Parquet output, so
    the many small files are not read again, even if an executor is lost.
    """
    output_path = Location(intake).new_folder("triage") / "files"
    log.info("Accepted pages and quarantined files go to %s", output_path)
    with small_file_scan_conf(files.sparkSession):
        return store_with_quarantine(
            validate_files(files, schema), output_path, F.col("status") == STATUS_OK
        ).drop("outcome")


def compact_pages(
    spark: SparkSession,
    folder: AnyPath,
    table_path: AnyPath,
    day: date | None = None,
    intake: AnyPath | None = None,
) -> DataFrame:
    """Compact the valid files, or only those fetched on ``day``, into a nested table partitioned by fetch day.

    Only the partitions of the loaded days are overwritten. Returns the full table.
    """
    pattern = PAGE_FILE_GLOB if day is None else f"{day:%Y%m%d}_{PAGE_FILE_GLOB}"
    pages = (
        select_valid_pages(
            triage(
                spark,
                [folder],
                intake or default_intake_folder(table_path),
                pattern=pattern,
            )
        )
        .withColumn("fetched_at", file_timestamp(F.col("file_path")))
        .withColumn("fetch_day", F.to_date("fetched_at"))
    )
    replace_partitions(
        pages,
        table_path,
        "fetch_day",
        spread_by="file_path",
        values=[] if day is None else [day],
    )
    return read_parquet_folder(spark, table_path, pages.schema)


def load_titles(
    spark: SparkSession,
    landing: AnyPath,
    table_path: AnyPath,
    intake: AnyPath | None = None,
) -> DataFrame:
    """Load the movie and TV pages of a landing area into one new table of titles, and return it."""
    folders = [Location(landing) / kind_folder(kind) for kind in KINDS]
    source_folders = [folder for folder in folders if folder.exists()] or folders
    validated_files = triage(
        spark,
        source_folders,
        intake or default_intake_folder(table_path),
        MOVIE_OR_TV_PAGE,
    )
    return store(unify_titles(select_valid_pages(validated_files)), table_path)
