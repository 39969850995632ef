"""Read-only queries that run individual steps of the main job on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagereel.functions.text import format_list
from pagereel.operators.curate import CURATED_FIELDS, curate_records
from pagereel.operators.flatten import flatten_pages
from pagereel.operators.genres import GenreLookup
from pagereel.operators.latest import keep_latest
from pagereel.operators.profile import profile_missing_values
from pagereel.operators.search import Search, discover
from pagereel.schemas import LANDED_RECORD, RECORD
from pagereel.sources.landing import validate_files, select_valid_pages
from pagereel.sources.tables import read_table_parallel, read_table

AS_OF = date(2024, 3, 1)


def _load_genre_lookup(spark: SparkSession, data_dir: str) -> GenreLookup:
    return GenreLookup(read_table(spark, data_dir, "genres"))


def _label_listings(listings: DataFrame, lookup: GenreLookup) -> DataFrame:
    return lookup.with_categories(listings, F.col("genre_ids"), "genre_array").select(
        "listing_id",
        "id",
        "genre_array",
        format_list(F.col("genre_array")).alias("genre"),
        format_list(F.col("genre_ids")).alias("genre_ids"),
    )


def parse_landed_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all valid landed files directly from the table that holds their bodies."""
    pages = select_valid_pages(
        validate_files(read_table_parallel(spark, data_dir, "landing_files"))
    )
    return flatten_pages(pages).select(LANDED_RECORD.names)


def flatten_page_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the delivered pages to one row per record, keeping one row for each empty page."""
    pages = read_table(spark, data_dir, "movie_pages")
    return flatten_pages(
        pages.select("file_id", "page", "total_pages", "total_results", "results")
    )


def movie_genre_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalog movie and genre, keeping movies without genres and ids without labels."""
    return _load_genre_lookup(spark, data_dir).bridge(
        read_table(spark, data_dir, "catalog_movies").select("id", "genre_ids")
    )


def label_listing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing with its genre labels, as an array and as a string."""
    return _label_listings(
        read_table(spark, data_dir, "movie_listings"),
        _load_genre_lookup(spark, data_dir),
    )


def label_listing_genres_by_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``label_listing_genres`` by exploding, joining and regrouping, as for a lookup too large to inline."""
    lookup = GenreLookup(read_table(spark, data_dir, "genres"), max_inline=0)
    return _label_listings(read_table(spark, data_dir, "movie_listings"), lookup)


def curate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate every listing with labels, formatted ids, image URLs and placeholders, without dropping rows."""
    listings = read_table(spark, data_dir, "movie_listings")
    return curate_records(
        listings, _load_genre_lookup(spark, data_dir), keep=["listing_id"]
    )


def curate_delivered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one curated row per movie in the delivered pages, using its most recently fetched record."""
    order_by = ("fetched_at", "file_id", "slot")
    records = flatten_pages(read_table(spark, data_dir, "movie_pages")).select(
        *CURATED_FIELDS, *order_by
    )
    return curate_records(
        keep_latest(records, ["id"], order_by), _load_genre_lookup(spark, data_dir)
    )


def listing_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values per field in the raw listings, before placeholders replace them."""
    return profile_missing_values(
        read_table(spark, data_dir, "movie_listings").select(RECORD.names)
    )


def discover_movies(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    delay_days: int = 30,
    language: str = "en",
) -> DataFrame:
    """Return the catalog movies that a pull on ``as_of`` would list, most popular first."""
    catalog = read_table(spark, data_dir, "catalog_movies")
    return discover(catalog, as_of, Search(delay_days, language)).select(RECORD.names)


def recent_releases(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, delay_days: int = 1
) -> DataFrame:
    """Return all movies released in the lookback window, regardless of language and content flags."""
    search = Search(delay_days, language=None, include_adult=True, include_video=True)
    return discover(
        read_table(spark, data_dir, "catalog_movies"), as_of, search
    ).select(RECORD.names)
