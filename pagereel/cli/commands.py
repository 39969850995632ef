"""CLI subcommands. Each is a thin wrapper that passes its arguments to a single job."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pagereel import schemas
from pagereel.cli import options as opt
from pagereel.cli.options import Option
from pagereel.operators.search import Search, discover
from pagereel.plans import curate, daily, ingest, landing, listings, publish, releases
from pagereel.registry import all_queries, parse_parameters
from pagereel.reports.views import register_temp_view
from pagereel.sinks.files import copy_folder, move_folder
from pagereel.sinks.versioned import VersionedTable
from pagereel.sources.genres import standard_genres
from pagereel.sources.service import CatalogService
from pagereel.streaming.ingest import ingest_landing
from pagereel.streaming.jobs import STREAMS, start_stream

Action = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    run: Action
    options: tuple[Option, ...]


COMMANDS: dict[str, Command] = {}


def command(name: str, *options: Option) -> Callable[[Action], Action]:
    """Register the decorated function as a subcommand. Its docstring becomes the help text."""

    def register(action: Action) -> Action:
        COMMANDS[name] = Command(action, options)
        return action

    return register


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the versioned table at ``path``, falling back to plain Parquet."""
    table = VersionedTable(spark, path)
    return table.read() if table.exists() else spark.read.parquet(path)


def _source(spark: SparkSession, args: Namespace) -> ingest.Catalog:
    if not args.catalog.startswith("https://"):
        return _read_table(spark, args.catalog)
    token = args.token_file.read_text().strip() if args.token_file else None
    return CatalogService(args.catalog, token, args.translation, args.connections)


def _load_genres(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_table(spark, args.genres) if args.genres else standard_genres(spark)


def _curation_kwargs(spark: SparkSession, args: Namespace) -> dict:
    return {
        "image_prefix": args.image_prefix,
        "genres": _load_genres(spark, args),
        "intake": args.intake,
        "kind": args.kind,
    }


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show()


def _show_counts(report_df: DataFrame, column: str) -> None:
    report_df.groupBy(column).count().orderBy(column).show()


@command(
    "pull", *opt.SOURCE, opt.LANDING, opt.RUN_TIME, opt.DELAY, opt.KIND, opt.LANGUAGE
)
def _pull(spark: SparkSession, args: Namespace) -> None:
    """Fetch titles from a recent date window into the landing area, one JSON file per page."""
    run_time = args.run_time or datetime.now()
    print(
        ingest.pull(
            spark,
            _source(spark, args),
            args.landing,
            run_time,
            args.delay,
            args.kind,
            args.language,
        )
    )


@command(
    "backfill", *opt.SOURCE, opt.LANDING, *opt.DAYS, opt.DELAY, opt.KIND, opt.LANGUAGE
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pull for every incomplete day in a date range."""
    days = args.first_day, args.last_day
    print(
        ingest.backfill(
            spark,
            _source(spark, args),
            args.landing,
            *days,
            args.delay,
            args.kind,
            args.language,
        )
    )


@command("upload", opt.FOLDER, opt.CONTAINER)
def _upload(spark: SparkSession, args: Namespace) -> None:
    """Move a folder's files into a container without overwriting existing files."""
    _show_counts(move_folder(spark, args.folder, args.container), "status")


@command(
    "copy",
    opt.FOLDER,
    Option("--new-container", "folder to create", default="newcontainer"),
)
def _copy(spark: SparkSession, args: Namespace) -> None:
    """Copy a folder's files into a new container."""
    copy_folder(spark, args.folder, args.new_container)


@command(
    "curate",
    opt.FOLDER,
    Option("table", "name of the table to create"),
    Option("--replace", "replace the table if it exists", action="store_true"),
    *opt.CURATION,
)
def _curate(spark: SparkSession, args: Namespace) -> None:
    """Curate landed pages into a named table with one row per movie."""
    curate.curate_to_table(
        spark,
        args.folder,
        args.table,
        replace=args.replace,
        **_curation_kwargs(spark, args),
    ).show()


@command(
    "export", opt.FOLDER, Option("csv_file", "path of the CSV file"), *opt.CURATION
)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Curate landed pages into a single CSV file."""
    curate.curate_to_csv(
        spark, args.folder, args.csv_file, **_curation_kwargs(spark, args)
    )


@command(
    "import",
    Option("export", "CSV file, or folder of them"),
    opt.OUTPUT,
    Option(
        "--published",
        "the export is one of the published table, as a daily run writes",
        action="store_true",
    ),
)
def _import(spark: SparkSession, args: Namespace) -> None:
    """Load a CSV export into a typed table, restoring nulls, dates and arrays."""
    curate.import_csv(spark, args.export, args.output, args.published)


@command(
    "daily",
    *opt.SOURCE,
    Option(
        "home",
        "folder of the landing area, the published table, its exports and any plainly named container",
    ),
    Option("--local-only", "stop after landing the pages", action="store_true"),
    opt.RUN_TIME,
    opt.DELAY,
    opt.KIND,
    opt.LANGUAGE,
    opt.CONTAINER,
    opt.GENRES,
    opt.IMAGE_PREFIX_OPTION,
)
def _daily(spark: SparkSession, args: Namespace) -> None:
    """Pull, upload, curate, merge and export in one run."""
    daily.daily_run(
        spark,
        _source(spark, args),
        args.home,
        run_time=args.run_time or datetime.now(),
        delay_days=args.delay,
        kind=args.kind,
        language=args.language,
        container=args.container,
        local_only=args.local_only,
        genres=_load_genres(spark, args),
        image_prefix=args.image_prefix,
    )


@command(
    "triage",
    opt.FOLDER,
    Option("intake", "folder for accepted pages and quarantined files"),
)
def _triage(spark: SparkSession, args: Namespace) -> None:
    """Split a folder's files into valid pages and quarantined files."""
    _show_counts(landing.triage(spark, [args.folder], args.intake), "status")


@command(
    "compact",
    opt.FOLDER,
    opt.OUTPUT,
    Option("--day", "reload only this day", type=date.fromisoformat),
    opt.INTAKE,
)
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact page files into a nested table partitioned by fetch date."""
    landing.compact_pages(spark, args.folder, args.output, args.day, args.intake)


@command("unify", opt.LANDING, opt.OUTPUT, opt.INTAKE)
def _unify(spark: SparkSession, args: Namespace) -> None:
    """Load the landed movies and shows into one table of titles."""
    _show_counts(
        landing.load_titles(spark, args.landing, args.output, args.intake), "kind"
    )


@command("adopt", Option("movies", "Parquet table of published movies"), opt.PUBLISHED)
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialise a versioned table from movies published as plain Parquet."""
    publish.published_table(spark, args.published).adopt(args.movies, schemas.PUBLISHED)


@command(
    "merge",
    opt.LISTINGS,
    opt.PUBLISHED,
    Option("aside", "folder for listings without an id"),
    opt.GENRES,
    opt.IMAGE_PREFIX_OPTION,
)
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert each movie's latest listing into the published table."""
    table = publish.published_table(spark, args.published)
    listings_df = _read_table(spark, args.listings)
    _show_counts(
        publish.upsert_listings(
            table, listings_df, _load_genres(spark, args), args.aside, args.image_prefix
        ),
        "action",
    )


@command(
    "purge",
    opt.CATALOG,
    opt.PUBLISHED,
    Option("archive", "folder for the removed movies"),
)
def _purge(spark: SparkSession, args: Namespace) -> None:
    """Remove withdrawn, adult and video titles from the published table."""
    table = publish.published_table(spark, args.published)
    _show_counts(
        publish.purge_withdrawn(table, _read_table(spark, args.catalog), args.archive),
        "reason",
    )


@command("relabel", opt.PUBLISHED, opt.GENRES)
def _relabel(spark: SparkSession, args: Namespace) -> None:
    """Update the published table's genre labels from the lookup table."""
    _show_counts(
        publish.relabel_genres(
            publish.published_table(spark, args.published), _load_genres(spark, args)
        ),
        "changed",
    )


@command(
    "obsolete",
    Option("table", "folder of a versioned table"),
    Option("--keep", "newest versions that must stay readable", type=int, default=2),
)
def _obsolete(spark: SparkSession, args: Namespace) -> None:
    """List the folders of a versioned table that can be removed."""
    for folder in VersionedTable(spark, args.table).obsolete_folders(args.keep):
        print(folder)


@command(
    "share",
    opt.PUBLISHED,
    Option("database", "existing database for the tables"),
    opt.OUTPUT,
)
def _share(spark: SparkSession, args: Namespace) -> None:
    """Save the published movies as named tables, one of them stored in the output folder."""
    publish.publish_table_copies(
        _read_table(spark, args.published), args.database, args.output
    )


@command("by-month", opt.PUBLISHED, opt.OUTPUT)
def _partition_by_month(spark: SparkSession, args: Namespace) -> None:
    """Write the published movies to a narrow table partitioned by release month."""
    releases.store_by_month(_read_table(spark, args.published), args.output)


@command(
    "refresh",
    opt.CATALOG,
    Option("table", "folder written by the command 'by-month'"),
    *opt.DAYS,
)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a release date range of the month-partitioned table with movies from the catalogue."""
    releases.refresh_window(
        _read_table(spark, args.catalog), args.table, args.first_day, args.last_day
    )


@command("validate", opt.LISTINGS, opt.OUTPUT, opt.GENRES)
def _validate(spark: SparkSession, args: Namespace) -> None:
    """Apply the validation rules to split listings into valid and quarantined rows."""
    listings.split_by_validity(
        _read_table(spark, args.listings), _load_genres(spark, args), args.output
    )


@command("history", opt.LISTINGS, opt.OUTPUT)
def _history(spark: SparkSession, args: Namespace) -> None:
    """Write each movie's change history with a validity period per version."""
    listings.store_change_history(_read_table(spark, args.listings), args.output)


@command("paginate", opt.CATALOG, opt.OUTPUT)
def _paginate(spark: SparkSession, args: Namespace) -> None:
    """Write the whole catalogue, most popular first, as one JSON page per line."""
    ingest.export_pages(_read_table(spark, args.catalog), args.output)


@command(
    "ingest",
    opt.FOLDER,
    opt.OUTPUT,
    opt.PROGRESS,
    Option("archive", "folder that receives ingested files"),
)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append the records of newly landed pages to a table and archive their files."""
    ingest_landing(spark, args.folder, args.output, args.progress, args.archive)


@command(
    "stream",
    Option("name", "the table to keep current", choices=STREAMS),
    opt.DATA_DIR,
    opt.OUTPUT,
    opt.PROGRESS,
    Option(
        "--every",
        "keep running at an interval such as '5 minutes'; by default stop when caught up",
    ),
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table as new files arrive in a data directory's tables."""
    start_stream(
        spark, args.name, args.data_dir, args.output, args.progress, args.every
    ).awaitTermination()


@command(
    "discover",
    opt.CATALOG,
    Option(
        "--as-of", "last day of the window; by default today", type=date.fromisoformat
    ),
    opt.DELAY,
    opt.LANGUAGE,
    Option("--include-adult", "also list adult films", action="store_true"),
    Option("--include-video", "also list video extras", action="store_true"),
    Option(
        "--date-column",
        "date to search by",
        choices=("release_date", "first_air_date"),
        default="release_date",
    ),
    opt.SAVE,
)
def _discover(spark: SparkSession, args: Namespace) -> None:
    """Search the catalogue by date window, language and content flags, most popular first."""
    search = Search(
        args.delay,
        args.language,
        args.include_adult,
        args.include_video,
        args.date_column,
    )
    _save_or_show(
        discover(_read_table(spark, args.catalog), args.as_of or date.today(), search),
        args,
    )


@command(
    "sql",
    Option("statement", "a query in Spark SQL"),
    Option(
        "--view",
        "offer a table to the query under a name",
        nargs=2,
        metavar=("NAME", "TABLE"),
        action="append",
    ),
    opt.SAVE,
)
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query against named, plain Parquet or versioned tables."""
    for name, path in args.view or []:
        register_temp_view(_read_table(spark, path), name)
    _save_or_show(spark.sql(args.statement), args)


@command(
    "query",
    Option("name", "see the command 'queries'", choices=all_queries(), metavar="name"),
    opt.DATA_DIR,
    Option(
        "--set",
        "give a parameter another value",
        nargs=2,
        metavar=("PARAMETER", "VALUE"),
        action="append",
    ),
    opt.SAVE,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query against the tables in a data directory."""
    query = all_queries()[args.name]
    _save_or_show(
        query(spark, args.data_dir, **parse_parameters(query, dict(args.set or []))),
        args,
    )
