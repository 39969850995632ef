"""Change history (SCD Type 2): build movie versions with validity periods from repeated listings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagereel.functions.text import names_where
from pagereel.operators.crowds import hot_key_conditions
from pagereel.operators.latest import LISTING_ORDER
from pagereel.operators.ordering import RangeBucketizer
from pagereel.scratch import materialize

TRACKED_FIELDS = ("title", "release_date", "poster_path", "genre_ids")


def change_history(
    listings: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row per movie version: a run of consecutive listings with equal values in ``fields``.

    A version is valid from its first listing to the next version's; reverting to earlier values starts a new one.
    A hot movie id can have too many listings for one window partition, so runs are computed within evenly sized
    range buckets of (id, time), numbered by the ``slice`` column, and then merged across bucket boundaries.
    """
    with_id = listings.filter(F.col("id").isNotNull())
    # Buckets still contain duplicates when sorted. Half-size buckets leave room for every row to appear twice.
    bucketizer = RangeBucketizer(
        with_id, [F.col(name) for name in ("id", *LISTING_ORDER)], fineness=2
    )
    snapshots = _deduplicate_hot_listings(with_id.select("id", *LISTING_ORDER, *fields))
    # Sort by movie before the shuffle so that repeated values are adjacent and compress well.
    bucketed = bucketizer.with_slice(
        snapshots.sortWithinPartitions("id", *LISTING_ORDER)
    )
    runs = materialize(_runs_within_slices(bucketizer.distribute(bucketed), fields))
    # Safe to broadcast: only a bucket's first and last movie can cross a boundary, so at most two rows per bucket.
    boundaries = F.broadcast(
        _slice_boundaries(runs.filter(bucketizer.touches_cut(F.col("id"))))
    )
    run_end = F.coalesce("next_start", "end_after_slice")
    return (
        runs.join(boundaries, ["slice", "id"], "left")
        .fillna(0, ["continued", "versions_before"])
        .filter(F.col("run") > F.col("continued"))
        .select(
            "id",
            (F.col("versions_before") + F.col("run") - F.col("continued"))
            .cast("int")
            .alias("version"),
            "state.*",
            F.col("start.time").alias("valid_from"),
            run_end["time"].alias("valid_to"),
            (F.coalesce(run_end["row"], F.col("rows")) - F.col("start.row")).alias(
                "listings"
            ),
        )
    )


def reverted_changes(
    history: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return the versions that exactly revert the previous change, as when the source serves a stale response.

    ``fields_reverted`` lists the reverted fields, and ``is_current`` marks a movie's current version.
    Versions are matched by self-joins on (id, version), which spread a movie with many versions over all tasks.
    """

    def lag_versions(offset: int, name: str) -> DataFrame:
        return history.select(
            "id",
            (F.col("version") + offset).alias("version"),
            F.struct(*fields).alias(name),
        )

    field_changed = {
        name: ~F.col(name).eqNullSafe(F.col("undone")[name]) for name in fields
    }
    return (
        history.join(lag_versions(2, "restored"), ["id", "version"])
        .join(lag_versions(1, "undone"), ["id", "version"])
        .filter(F.struct(*fields) == F.col("restored"))
        .select(
            "id",
            "version",
            F.col("valid_from").alias("reverted_at"),
            names_where(field_changed).alias("fields_reverted"),
            F.col("valid_to").isNull().alias("is_current"),
        )
    )


def _deduplicate_hot_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate only the listings frequent enough to skew a bucket. The rest are not worth a shuffle."""
    (is_hot,) = hot_key_conditions(listings, "listing_id")
    return listings.filter(~is_hot).union(listings.filter(is_hot).distinct())


def _runs_within_slices(listings: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each movie's runs within a bucket, with the run number, its start and the next run's start.

    Duplicate listings share a dense rank and never start a new run, so they count as one row.
    """
    segment_window = Window.partitionBy("slice", "id").orderBy(*LISTING_ORDER, *fields)
    unbounded_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rows_before = (F.dense_rank().over(segment_window) - 1).cast("bigint")
    state = F.struct(*fields)
    prev_state = F.struct(
        *[F.lag(name).over(segment_window).alias(name) for name in fields]
    )
    flagged = listings.withColumns(
        {
            "changed": F.lag("id").over(segment_window).isNull()
            | ~state.eqNullSafe(prev_state),
            "start": F.struct(
                rows_before.alias("row"), F.col("fetched_at").alias("time")
            ),
            "is_last": F.lead("id").over(segment_window).isNull(),
        }
    )
    # Keep the last row for one more step, because its rank is the row count of the (slice, id) segment.
    run_bounds = flagged.filter(F.col("changed") | F.col("is_last")).withColumns(
        {
            "rows": F.max(F.col("start.row") + 1).over(unbounded_window),
            "next_start": F.lead(F.when(F.col("changed"), F.col("start"))).over(
                segment_window
            ),
            "run": F.row_number().over(segment_window),
        }
    )
    return run_bounds.filter("changed").select(
        "slice", "id", state.alias("state"), "rows", "start", "next_start", "run"
    )


def _slice_boundaries(runs: DataFrame) -> DataFrame:
    """For each (slice, id) segment, compute the values needed to merge runs across bucket boundaries.

    ``continued`` is 1 if the segment's first run continues from the previous segment; ``versions_before``
    counts the versions started in earlier segments; ``end_after_slice`` is the actual end of its last run,
    in row numbers relative to the segment.
    """
    segments = runs.groupBy("slice", "id", "rows").agg(
        F.max("run").alias("runs"),
        F.min_by(F.struct("state", "start", "next_start"), "run").alias("first"),
        F.max_by("state", "run").alias("last_state"),
    )
    movie_window = Window.partitionBy("id").orderBy("slice")
    is_continued = F.col("first.state").eqNullSafe(
        F.lag("last_state").over(movie_window)
    )
    segments = segments.withColumns(
        {
            "continued": is_continued.cast("int"),
            "opening": F.when(is_continued, F.col("first.next_start")).otherwise(
                F.col("first.start")
            ),
            "offset": F.sum("rows").over(movie_window) - F.col("rows"),
            "all_rows": F.sum("rows").over(Window.partitionBy("id")),
        }
    )
    first_version_start = F.col("opening").withField(
        "row", F.col("opening.row") + F.col("offset")
    )
    following_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_version_start = F.min(first_version_start).over(following_window)
    end_row = F.coalesce(next_version_start["row"], F.col("all_rows")) - F.col("offset")
    new_version_count = F.col("runs") - F.col("continued")
    return segments.select(
        "slice",
        "id",
        "continued",
        (F.sum(new_version_count).over(movie_window) - new_version_count).alias(
            "versions_before"
        ),
        F.struct(end_row.alias("row"), next_version_start["time"].alias("time")).alias(
            "end_after_slice"
        ),
    )
