"""The main job: curate a folder of landed pages into one cleaned, genre-labelled row per movie."""

from pyspark.sql import DataFrame, SparkSession

from pagereel.operators.curate import IMAGE_PREFIX, curate_pages, restore_types
from pagereel.operators.genres import GenreLookup
from pagereel.plans.landing import default_intake_folder, triage
from pagereel.schemas import CURATED, PAGE_SCHEMA_BY_KIND, PUBLISHED
from pagereel.sinks.csv import export_csv_file
from pagereel.sinks.named import publish_table, get_versioned_table
from pagereel.sinks.parquet import store
from pagereel.sources.csv import read_csv
from pagereel.sources.genres import standard_genres
from pagereel.sources.landing import select_valid_pages
from pagereel.storage import AnyPath


def curate_landing(
    spark: SparkSession,
    folder: AnyPath,
    image_prefix: str = IMAGE_PREFIX,
    genres: DataFrame | None = None,
    intake: AnyPath | None = None,
    kind: str = "movie",
) -> DataFrame:
    """Curate the titles in a flat folder of page files of one ``kind``. Invalid files are quarantined in ``intake``.

    ``intake`` defaults to a sibling of ``folder``, and ``genres`` to the standard lookup. TV show columns are
    renamed to match the movie schema.
    """
    lookup = GenreLookup(standard_genres(spark) if genres is None else genres)
    pages = select_valid_pages(
        triage(
            spark,
            [folder],
            intake or default_intake_folder(folder),
            PAGE_SCHEMA_BY_KIND[kind],
        )
    )
    return curate_pages(pages, lookup, image_prefix, kind=kind)


def curate_to_table(
    spark: SparkSession,
    folder: AnyPath,
    table_name: str,
    image_prefix: str = IMAGE_PREFIX,
    genres: DataFrame | None = None,
    intake: AnyPath | None = None,
    kind: str = "movie",
    replace: bool = False,
) -> DataFrame:
    """Curate a folder into a named Parquet table and return the table, read by name.

    By default the quarantine folder is next to the table's data, in the database directory.
    """
    if not replace and spark.catalog.tableExists(table_name):
        raise FileExistsError(
            f"The table {table_name} exists already, and replacing it was not asked for."
        )
    intake = intake or default_intake_folder(
        get_versioned_table(spark, table_name).root
    )
    return publish_table(
        curate_landing(spark, folder, image_prefix, genres, intake, kind), table_name
    )


def curate_to_csv(
    spark: SparkSession,
    folder: AnyPath,
    csv_file: AnyPath,
    image_prefix: str = IMAGE_PREFIX,
    genres: DataFrame | None = None,
    intake: AnyPath | None = None,
    kind: str = "movie",
) -> DataFrame:
    """Curate a folder into one CSV file, replacing an earlier export, and return the file's rows.

    By default the quarantine lies beside the file.
    """
    intake = intake or default_intake_folder(csv_file)
    export_csv_file(
        curate_landing(spark, folder, image_prefix, genres, intake, kind), csv_file
    )
    return read_csv(spark, csv_file, CURATED)


def import_csv(
    spark: SparkSession,
    export_path: AnyPath,
    table_path: AnyPath,
    published: bool = True,
) -> DataFrame:
    """Load a CSV export (file or folder) into a new table, restoring nulls, dates and arrays.

    Set ``published`` to True for an export of the published table, or False for one written by ``curate_to_csv``.
    """
    return store(
        restore_types(
            read_csv(spark, export_path, PUBLISHED if published else CURATED)
        ),
        table_path,
    )
