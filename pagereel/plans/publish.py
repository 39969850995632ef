"""Maintenance of the published table. Each job commits a new version and is safe to interrupt and rerun."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagereel.functions.text import parse_ids
from pagereel.operators.curate import CURATED_FIELDS, IMAGE_PREFIX, curate_records
from pagereel.operators.genres import GenreLookup
from pagereel.operators.joins import salted_join_groups
from pagereel.operators.latest import LISTING_ORDER, keep_latest
from pagereel.operators.merge import merge_newer, filter_newer_rows
from pagereel.operators.ranking import drop_exact_duplicates
from pagereel.schemas import PUBLISHED
from pagereel.scratch import materialize
from pagereel.sinks.named import (
    create_table_at,
    create_table_from_query,
    create_empty_table,
    append_to_table,
)
from pagereel.sinks.versioned import VersionedTable
from pagereel.storage import AnyPath


def published_table(spark: SparkSession, folder: AnyPath) -> VersionedTable:
    """Return the published movies table in ``folder``. The first merge creates it if it does not exist."""
    return VersionedTable(spark, folder, ["id"])


def merge_increment(table: VersionedTable, curated: DataFrame) -> None:
    """Upsert an incremental batch of curated rows, one per id, each with its ``fetched_at``.

    Intended for batches that are small relative to the table. Only the parts of the table that contain
    the incoming ids are read, and only those that change are rewritten.
    """
    incoming = curated.filter(F.col("id").isNotNull()).select(PUBLISHED.names)
    if table.exists():
        incoming = materialize(incoming)
        incoming = filter_newer_rows(table.read(near=incoming), incoming)
    table.upsert(incoming)


def upsert_listings(
    table: VersionedTable,
    listings: DataFrame,
    genres: DataFrame,
    aside: AnyPath,
    image_prefix: str = IMAGE_PREFIX,
) -> DataFrame:
    """Curate and upsert each movie's latest listing, and return the fully rewritten table with each row's ``action``.

    Listings with a null id match no movie. They are deduplicated and saved to the versioned table at ``aside``.
    """
    unmatched = drop_exact_duplicates(
        listings.filter(F.col("id").isNull()), "listing_id"
    )
    VersionedTable(table.spark, aside, ["listing_id"]).upsert(unmatched)

    records = listings.filter(F.col("id").isNotNull()).select(
        *CURATED_FIELDS, *LISTING_ORDER
    )
    latest = keep_latest(records, ["id"], LISTING_ORDER)
    incoming = curate_records(
        latest, GenreLookup(genres), image_prefix, keep=["fetched_at"]
    ).select(PUBLISHED.names)
    existing = table.read() if table.exists() else incoming.limit(0)
    return table.replace_with_notes(merge_newer(existing, incoming), "action")


def purge_withdrawn(
    table: VersionedTable, catalog: DataFrame, archive_path: AnyPath
) -> DataFrame:
    """Delete movies that are no longer in the catalogue or are now flagged as adult or video.

    They are first archived, with their ``reason``, in the versioned table at ``archive_path``, which is returned.
    The archive is keyed by id and fetch time, so rerunning an interrupted purge creates no duplicates.
    """
    existing = table.read()
    flags = catalog.select("id", "adult", "video", F.lit(True).alias("offered"))
    reason = (
        F.when(F.col("offered").isNull(), "withdrawn")
        .when(F.col("adult"), "adult")
        .when(F.col("video"), "video")
    )
    reasons = (
        existing.select("id")
        .join(flags, "id", "left")
        .select("id", reason.alias("reason"))
    )
    deletions = salted_join_groups(reasons.filter(F.col("reason").isNotNull()))

    archive_table = VersionedTable(table.spark, archive_path, ["id", "fetched_at"])
    archive_table.upsert(existing.join(deletions, "id"))
    table.replace(existing.join(deletions, "id", "left_anti"))
    return archive_table.read()


def relabel_genres(table: VersionedTable, genres: DataFrame) -> DataFrame:
    """Recompute genre labels from the stored ``genre_ids``, fixing wrong order, duplicates and outdated names.

    Returns each movie's ``old_genre`` and ``genre``, and whether it ``changed``.
    """
    existing = table.read().withColumn("old_genre", F.col("genre"))
    relabelled = GenreLookup(genres).with_label(existing, parse_ids(F.col("genre_ids")))
    committed = table.replace_with_notes(relabelled, "old_genre")
    has_changed = F.col("genre") != F.col("old_genre")
    return committed.select(
        "id", "genre_ids", "old_genre", "genre", has_changed.alias("changed")
    )


def publish_table_copies(
    published: DataFrame, database: str, external_folder: AnyPath
) -> dict[str, DataFrame]:
    """Publish the movies as three named tables in a database, and return each one read back by name.

    ``from_query`` is created from a query (CTAS), ``declared`` is created empty and then appended to, and
    ``external`` is stored in ``external_folder``. No table is created if any of the three already exists.
    """
    spark = published.sparkSession
    table_names = {
        variant: f"{database}.{variant}"
        for variant in ("from_query", "declared", "external")
    }
    if existing_tables := [
        name for name in table_names.values() if spark.catalog.tableExists(name)
    ]:
        raise FileExistsError(
            f"These tables exist already: {', '.join(existing_tables)}"
        )

    published.createOrReplaceTempView("movies_to_share")
    create_empty_table(spark, table_names["declared"], published.schema.toDDL())
    return {
        "from_query": create_table_from_query(
            spark, table_names["from_query"], "SELECT * FROM movies_to_share"
        ),
        "declared": append_to_table(published, table_names["declared"]),
        "external": create_table_at(
            published, table_names["external"], external_folder
        ),
    }
