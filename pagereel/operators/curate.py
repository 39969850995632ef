"""Conversions between raw records and the flat, text-formatted rows of the published table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagereel.functions import text
from pagereel.functions.dates import parse_date
from pagereel.functions.page_files import file_kind, file_page, file_timestamp
from pagereel.operators.flatten import flatten_pages
from pagereel.operators.genres import GenreLookup
from pagereel.operators.latest import keep_latest
from pagereel.schemas import CURATED, TV_FIELD_NAMES

# URL prefix for image paths: the image host and the size to serve.
IMAGE_PREFIX = "www.example.org/t/p/w600_and_h900_bestv2"
IMAGE_FIELDS = ("poster_path", "backdrop_path")
CURATED_FIELDS = [name for name in CURATED.names if name != "genre"]
TITLE_FIELDS = (
    *TV_FIELD_NAMES,
    "original_language",
    "genre_ids",
    "popularity",
    "vote_count",
)


def curate_records(
    records: DataFrame,
    lookup: GenreLookup,
    image_prefix: str = IMAGE_PREFIX,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert records to the curated schema, followed by the ``keep`` columns. The row count is preserved.

    Genre ids become labels, arrays become strings and image paths become URLs. Missing images, empty arrays
    and blank overviews are replaced with the placeholder.
    """
    urls = {
        name: text.null_to_placeholder(text.with_prefix(F.col(name), image_prefix))
        for name in IMAGE_FIELDS
    }
    cleaned_cols = {
        "genre_ids": text.format_list(F.col("genre_ids")),
        "overview": text.blank_to_placeholder(F.col("overview")),
    }
    return (
        lookup.with_label(records)
        .withColumns(urls | cleaned_cols)
        .select(*CURATED.names, *keep)
    )


def landed_records(pages: DataFrame) -> DataFrame:
    """Flatten landed pages into records with ``kind``, ``fetched_at`` and ``rank``, a sort key for fetch order.

    Files with no timestamp in their name sort first, ordered by path.
    """
    path = F.col("file_path")
    with_metadata = pages.select(
        file_kind(path).alias("kind"),
        file_timestamp(path).alias("fetched_at"),
        F.when(file_timestamp(path).isNull(), path).alias("unstamped_path"),
        file_page(path).alias("page"),
        "results",
    )
    return flatten_pages(with_metadata).withColumn(
        "rank", F.struct("fetched_at", "unstamped_path", "page", "slot")
    )


def _with_movie_fields(records: DataFrame, is_show: Column) -> DataFrame:
    """Copy the title and date fields of TV shows into the corresponding movie columns."""
    return records.withColumns(
        {
            name: F.when(is_show, F.col(tv_name)).otherwise(F.col(name))
            for name, tv_name in TV_FIELD_NAMES.items()
        }
    )


def curate_pages(
    pages: DataFrame,
    lookup: GenreLookup,
    image_prefix: str = IMAGE_PREFIX,
    keep: Sequence[str] = (),
    kind: str = "movie",
) -> DataFrame:
    """Curate landed pages of a single kind, keeping the most recently fetched record for each id."""
    records = landed_records(pages)
    if kind == "tv":
        records = _with_movie_fields(records, F.lit(True))
    latest = keep_latest(
        records.select(*CURATED_FIELDS, *keep, "rank"), ["id"], ["rank"]
    )
    return curate_records(latest, lookup, image_prefix, keep)


def unify_titles(pages: DataFrame) -> DataFrame:
    """Return the latest record for each movie or TV show in landed pages, using the movie column names.

    Movies and shows have separate id spaces, so ``kind`` is part of the deduplication key.
    """
    records = _with_movie_fields(
        landed_records(pages).filter(F.col("id").isNotNull()), F.col("kind") == "tv"
    )
    titles = records.select("kind", "id", *TITLE_FIELDS, "fetched_at", "rank")
    return keep_latest(titles, ["kind", "id"], ["rank"]).drop("rank")


def restore_types(curated: DataFrame) -> DataFrame:
    """Parse the placeholders and strings in curated rows back into nulls, arrays and dates."""
    return curated.select(
        "id",
        "title",
        *[
            text.placeholder_to_null(F.col(name)).alias(name)
            for name in ("overview", *IMAGE_FIELDS)
        ],
        text.parse_ids(F.col("genre_ids")).alias("genre_ids"),
        text.parse_labels(F.col("genre")).alias("genres"),
        parse_date(F.col("release_date")).alias("release_date"),
        "popularity",
        "vote_average",
        "vote_count",
    )
