"""Streaming jobs that maintain versioned tables of movie data, independent of arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagereel.operators.flatten import flatten_pages
from pagereel.operators.genres import GenreLookup
from pagereel.operators.latest import LISTING_ORDER, keep_latest
from pagereel.schemas import RECORD
from pagereel.scratch import materialize
from pagereel.sinks.versioned import VersionedTable
from pagereel.storage import AnyPath, Location
from pagereel.streaming.runner import (
    reject_preexisting_table,
    start_versioned_stream,
    start_bucketed_aggregation,
)

SESSION_GAP = timedelta(hours=48)


def upsert_latest(
    pages: DataFrame, output: AnyPath, progress: AnyPath, every: str | None = None
) -> StreamingQuery:
    """Upsert each movie's latest record and ``first_seen``. A late, older record can only lower ``first_seen``."""
    records = (
        flatten_pages(pages)
        .filter(F.col("id").isNotNull())
        .select(*RECORD.names, "file_id", "fetched_at", "slot")
    )
    latest = keep_latest(
        records,
        ["id"],
        ["fetched_at", "file_id", "slot"],
        first_seen=F.min("fetched_at"),
    )
    table = VersionedTable(pages.sparkSession, output, ["id"])
    return start_versioned_stream(
        latest.drop("slot"), table, table.upsert, progress, every
    )


def genre_counts(
    listings: DataFrame,
    genres: DataFrame,
    output: AnyPath,
    progress: AnyPath,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the number of ``movies`` per current ``genre`` label, with a null label for the grand total.

    Counts are incremental: when a movie's genres change, its old ID list is decremented and its new one is
    incremented. Labels are applied only to the aggregated counts. As in the batch rollup, counts of 1 are omitted.
    A batch contains only each movie's new list, so previous lists and counts are stored in tables under ``progress``.
    """
    spark = listings.sparkSession
    lookup = GenreLookup(genres)
    table = VersionedTable(spark, output)
    reject_preexisting_table(table, progress)
    movies_table = VersionedTable(spark, Location(progress) / "movies", ["id"])
    subtotals_table = VersionedTable(spark, Location(progress) / "subtotals")

    def commit_batch(updates: DataFrame, batch_id: int) -> None:
        updates = materialize(updates)
        deltas = updates.select("genre_ids", F.lit(1).alias("movies"))
        if batch_id:
            previous = movies_table.read(batch_id - 1, near=updates).join(
                updates, "id", "left_semi"
            )
            retractions = previous.select("genre_ids", F.lit(-1).alias("movies"))
            deltas = deltas.unionByName(retractions).unionByName(
                subtotals_table.read(batch_id - 1)
            )
        counts = materialize(
            deltas.groupBy("genre_ids")
            .agg(F.sum("movies").alias("movies"))
            .filter("movies > 0")
        )
        label_counts = (
            lookup.with_label(counts)
            .rollup("genre")
            .agg(F.sum("movies").alias("movies"))
        )
        table.replace(label_counts.filter("movies > 1"), batch_id)
        subtotals_table.replace(counts, batch_id)
        # Write the movies table last, because its version marks the batch as committed.
        movies_table.upsert(updates, batch_id)

    latest_genre_ids = F.max_by("genre_ids", F.struct(*LISTING_ORDER)).alias(
        "genre_ids"
    )
    latest = (
        listings.filter(F.col("id").isNotNull()).groupBy("id").agg(latest_genre_ids)
    )
    return start_versioned_stream(latest, movies_table, commit_batch, progress, every)


def listing_spells(
    listings: DataFrame, output: AnyPath, progress: AnyPath, every: str | None = None
) -> StreamingQuery:
    """Sessionize each movie's listings. A late-arriving listing can merge two sessions.

    Listings in the same tumbling window of length ``SESSION_GAP`` share a session, so the state has one row per
    movie and window regardless of listing volume. Windows are merged into sessions when a batch is committed.
    """
    window_start = F.window(
        "fetched_at", f"{SESSION_GAP // timedelta(seconds=1)} seconds"
    )["start"].alias("bucket")
    partial_sessions = (
        listings.filter(F.col("id").isNotNull())
        .groupBy("id", window_start)
        .agg(
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("deliveries"),
        )
    )
    table = VersionedTable(listings.sparkSession, output, ["id"])
    return start_bucketed_aggregation(
        partial_sessions, table, _merge_sessions, progress, every
    )


def _merge_sessions(stretches: DataFrame) -> DataFrame:
    """Merge each movie's partial sessions that are at most ``SESSION_GAP`` apart, returning one row per session."""
    movie_window = Window.partitionBy("id").orderBy("first_seen")
    is_new_session = F.col("first_seen") > F.lag("last_seen").over(
        movie_window
    ) + F.lit(SESSION_GAP)
    return (
        stretches.withColumn("opens", is_new_session)
        .withColumn("spell", F.count_if("opens").over(movie_window))
        .groupBy("id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("deliveries").alias("deliveries"),
        )
        .drop("spell")
    )
