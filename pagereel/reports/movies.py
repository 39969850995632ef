"""Movie-level reports built from the listing history.

The data is skewed: one movie can account for a third of all listings. Every report therefore uses
aggregations, so partial aggregation reduces a hot key to one row per task before the shuffle.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from pagereel.functions.dates import parse_date
from pagereel.functions.text import is_non_empty, with_prefix
from pagereel.operators.curate import IMAGE_FIELDS, IMAGE_PREFIX
from pagereel.operators.latest import LISTING_ORDER, keep_latest
from pagereel.schemas import RECORD

GOLDEN_RECORD_FIELDS = (
    "title",
    "overview",
    "release_date",
    "poster_path",
    "backdrop_path",
    "genre_ids",
    "popularity",
    "vote_average",
    "vote_count",
)
SNAPSHOT_FIELDS = ("title", "release_date", "poster_path")
OPENING_DAYS = 7


def latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing per id, with its listing count and first-seen time. Null ids form one group.

    The distinct count runs separately on two columns; a combined aggregation would shuffle every listing in
    full. Both sides group by a non-null key derived from the id, so the join needs no extra shuffle.
    """
    key_cols = {"movie": F.coalesce("id", F.lit(0)), "has_id": F.col("id").isNotNull()}
    records = listings.select("listing_id", "fetched_at", *RECORD.names).withColumns(
        key_cols
    )
    totals = records.groupBy(*key_cols).agg(
        F.count_distinct("listing_id").alias("times_listed"),
        F.min("fetched_at").alias("first_seen"),
    )
    return (
        keep_latest(records, list(key_cols), LISTING_ORDER)
        .join(totals, list(key_cols))
        .drop(*key_cols)
    )


def build_golden_records(listings: DataFrame) -> DataFrame:
    """Build one record per movie from each field's latest value that is not null, ``''``, NaN or an empty array."""

    def get_latest_valid_value(name: str) -> Column:
        value = F.col(name)
        match RECORD[name].dataType:
            case StringType():
                is_valid = value != ""
            case DoubleType():
                is_valid = value.isNotNull() & ~F.isnan(value)
            case ArrayType():
                is_valid = F.array_size(value) > 0
            case _:
                is_valid = value.isNotNull()
        return F.max_by(value, F.when(is_valid, F.struct(*LISTING_ORDER))).alias(name)

    return (
        listings.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(*map(get_latest_valid_value, GOLDEN_RECORD_FIELDS))
    )


def snapshot_diff(
    listings: DataFrame, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return movies ``added`` or ``changed`` between two point-in-time snapshots. Both cutoffs are exclusive."""

    def is_before(cutoff: datetime) -> Column:
        return F.col("fetched_at") < F.lit(cutoff.isoformat()).cast("timestamp_ntz")

    state = F.struct(*SNAPSHOT_FIELDS)
    order = F.struct(*LISTING_ORDER)
    return (
        listings.filter(F.col("id").isNotNull() & is_before(new_time))
        .groupBy("id")
        .agg(
            F.max_by(state, F.when(is_before(old_time), order)).alias("old"),
            F.max_by(state, order).alias("new"),
        )
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            "id",
            F.when(F.col("old").isNull(), "added").otherwise("changed").alias("change"),
            *[
                F.col(side)[name].alias(f"{side}_{name}")
                for name in SNAPSHOT_FIELDS
                for side in ("old", "new")
            ],
        )
    )


def field_conflicts(listings: DataFrame) -> DataFrame:
    """For each field, count movies with conflicting values and the values lost when deduplicating by id."""
    fields = [field for field in RECORD if field.name != "id"]

    def cast_to_string(field: StructField) -> Column:
        # Adding zero normalizes -0.0 to 0.0, the only case where equal values cast to different strings.
        value = (
            F.col(field.name) + 0.0
            if field.dataType == DoubleType()
            else F.col(field.name)
        )
        return value.cast("string")

    def summarize_conflicts(field: StructField) -> Column:
        distinct_count = F.col(field.name)
        return F.struct(
            F.lit(field.name).alias("field"),
            F.count_if(distinct_count > 1).alias("conflicting_movies"),
            F.sum(distinct_count - 1).alias("discarded_values"),
            F.max(distinct_count).alias("most_values"),
        )

    return (
        listings.filter(F.col("id").isNotNull())
        .select(
            "id",
            F.posexplode(F.array(*map(cast_to_string, fields))).alias("place", "value"),
        )
        .distinct()
        .groupBy("id")
        .agg(
            *[
                F.count_if(F.col("place") == index).alias(field.name)
                for index, field in enumerate(fields)
            ]
        )
        .agg(F.array(*map(summarize_conflicts, fields)).alias("fields"))
        .select(F.inline("fields"))
        .fillna(0)
    )


def image_manifest(listings: DataFrame, image_prefix: str = IMAGE_PREFIX) -> DataFrame:
    """Return each distinct image URL with its poster and backdrop flags, movie count and first-seen time."""
    image_refs = listings.select(
        "id", "fetched_at", F.posexplode(F.array(*IMAGE_FIELDS)).alias("role", "path")
    )
    is_poster = F.col("role") == IMAGE_FIELDS.index("poster_path")
    images = (
        image_refs.filter(is_non_empty(F.col("path")))
        .groupBy("path")
        .agg(
            F.bool_or(is_poster).alias("as_poster"),
            F.bool_or(~is_poster).alias("as_backdrop"),
            F.count_distinct("id").alias("movies"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    return images.withColumn(
        "path", with_prefix(F.col("path"), image_prefix)
    ).withColumnRenamed("path", "link")


def votes_after_release(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Compare the last opening-week vote count with the current count for each movie with a release date.

    Listings are pre-aggregated to one row per movie and day to bound the join fan-out.
    """
    movies = catalog.select(
        "id",
        parse_date(F.col("release_date")).alias("release_day"),
        F.col("vote_count").alias("current_votes"),
    ).filter(F.col("release_day").isNotNull())
    daily_votes = (
        listings.filter(F.col("vote_count").isNotNull())
        .groupBy(F.col("id").alias("movie"), F.to_date("fetched_at").alias("day"))
        .agg(F.max(F.struct(*LISTING_ORDER, "vote_count")).alias("seen"))
    )
    in_opening_week = F.datediff("day", "release_day").between(0, OPENING_DAYS - 1)
    return (
        movies.join(
            daily_votes, (F.col("id") == F.col("movie")) & in_opening_week, "left"
        )
        .groupBy(movies.columns)
        .agg(F.max("seen").alias("seen"))
        .select(
            "id",
            "release_day",
            F.col("seen.fetched_at").alias("seen_at"),
            F.col("seen.vote_count").alias("opening_votes"),
            "current_votes",
            F.try_subtract("current_votes", "seen.vote_count").alias("votes_since"),
        )
    )
