"""Reconciliation and completeness reports for the catalogue and the published table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagereel.functions.dates import parse_date
from pagereel.functions.text import PLACEHOLDER, is_non_empty, names_where

RECONCILED_FIELDS = (
    "original_title",
    "release_date",
    "title",
    "vote_average",
    "vote_count",
)


def reconcile(catalog: DataFrame, published: DataFrame) -> DataFrame:
    """Return the ``unpublished``, ``withdrawn`` and ``stale`` movies, listing the differing fields of stale ones."""
    source, target = F.col("source"), F.col("stored")
    fields = F.struct(*RECONCILED_FIELDS)
    source_rows = catalog.select("id", fields.alias("source"))
    joined = source_rows.join(
        published.select("id", fields.alias("stored")), "id", "full"
    )
    status = (
        F.when(target.isNull(), "unpublished")
        .when(source.isNull(), "withdrawn")
        .otherwise("stale")
    )
    field_differs = {
        name: (status == "stale") & ~source[name].eqNullSafe(target[name])
        for name in RECONCILED_FIELDS
    }
    mismatches = joined.filter(~source.eqNullSafe(target))
    return mismatches.select(
        "id", status.alias("status"), names_where(field_differs).alias("differing")
    )


def translation_coverage(catalog: DataFrame) -> DataFrame:
    """Count the movies with a translated title, an overview and artwork, per language and release year."""
    title = F.col("title")
    original = F.col("original_title")
    has_overview, has_poster, has_backdrop = (
        is_non_empty(F.col(name))
        for name in ("overview", "poster_path", "backdrop_path")
    )
    year = F.year(parse_date(F.col("release_date")))
    return catalog.groupBy("original_language", year.alias("release_year")).agg(
        F.count("*").alias("movies"),
        F.count_if(
            is_non_empty(title) & is_non_empty(original) & (title != original)
        ).alias("translated_titles"),
        F.count_if(has_overview).alias("with_overview"),
        F.count_if(has_poster).alias("with_poster"),
        F.count_if(has_backdrop).alias("with_backdrop"),
        (F.count_if(has_overview & has_poster & has_backdrop) / F.count("*")).alias(
            "complete_share"
        ),
    )


def language_genre_cube(published: DataFrame) -> DataFrame:
    """Count movies by language and genre label, with subtotals. ``level`` distinguishes them from null languages."""
    level = F.lit(["both", "language", "genre", "total"])[F.grouping_id()]
    return (
        published.cube("original_language", "genre")
        .agg(
            level.alias("level"),
            F.count("*").alias("movies"),
            F.count_if(F.col("poster_path") == PLACEHOLDER).alias("without_poster"),
            F.count_distinct("original_title").alias("titles"),
        )
        .filter(F.col("movies") > 1)
        .select(
            "level", "original_language", "genre", "movies", "without_poster", "titles"
        )
    )
