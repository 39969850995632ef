"""Streaming jobs that monitor ingestion: hourly data quality, pull progress and overdue pulls."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagereel.functions.text import is_non_empty
from pagereel.session import get_shuffle_partitions
from pagereel.sinks.versioned import VersionedTable
from pagereel.storage import AnyPath, Location
from pagereel.streaming.first_seen import deduplicate_within_batches
from pagereel.streaming.runner import start_versioned_stream, start_bucketed_aggregation

# Page ranges are assigned to buckets round-robin, which bounds the fan-out even for an extreme ``total_pages``.
_PAGES_PER_RANGE = 32
_PAGE_BUCKETS = 4_096
# Keep key ranges small: a batch rewrites all subtotals in a partition, and each pull has many of them.
_PULLS_PER_KEY_RANGE = 1_024


def _hour_after(timestamp_col: str) -> Column:
    return F.col(timestamp_col) + F.expr("INTERVAL 1 HOUR")


def hourly_quality(
    listings: DataFrame, output: AnyPath, progress: AnyPath, every: str | None = None
) -> StreamingQuery:
    """Maintain counts of delivered, incomplete and late rows per fetch hour."""
    counts = listings.groupBy(
        F.window("fetched_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        F.count("*").alias("deliveries"),
        F.count_if(F.col("id").isNull()).alias("without_id"),
        F.count_if(~is_non_empty(F.col("poster_path"))).alias("without_poster"),
        F.count_if(~is_non_empty(F.col("overview"))).alias("without_overview"),
        F.count_if(F.col("genre_ids").isNull() | (F.size("genre_ids") == 0)).alias(
            "without_genres"
        ),
        F.count_if(F.col("landed_at") > _hour_after("fetched_at")).alias("late"),
    )
    table = VersionedTable(listings.sparkSession, output, ["hour_start"])
    return start_versioned_stream(counts, table, table.upsert, progress, every)


def _page_range(page_col: str) -> Column:
    return F.expr(f"(greatest({page_col}, 1) - 1) div {_PAGES_PER_RANGE}")


def pull_progress(
    pages: DataFrame, output: AnyPath, progress: AnyPath, every: str | None = None
) -> StreamingQuery:
    """Track each pull's expected and arrived pages and its completion time. A higher page total reopens the pull.

    Arrivals are bucketed by page range. ``total_pages`` is replicated to every bucket it covers, so each
    bucket counts its expected pages independently and only the partial counts are merged.
    """
    page_bucket = (_page_range("page") % _PAGE_BUCKETS).alias("bucket")
    arrivals = pages.select(
        "pull_id",
        page_bucket,
        "total_pages",
        F.struct("page", "landed_at").alias("arrival"),
    )
    totals = deduplicate_within_batches(
        pages.select("pull_id", "total_pages").filter("total_pages > 0"),
        ["pull_id"],
        ["total_pages"],
    )
    covered_buckets = F.explode(
        F.sequence(
            F.lit(0), F.least(_page_range("total_pages"), F.lit(_PAGE_BUCKETS - 1))
        )
    )
    events = arrivals.unionByName(
        totals.withColumn("bucket", covered_buckets), allowMissingColumns=True
    )
    buckets = events.groupBy("pull_id", "bucket").agg(
        F.max("total_pages").alias("expected_pages"),
        F.sort_array(F.collect_set("arrival")).alias("arrivals"),
    )

    def is_first_expected_arrival(arrival: Column, index: Column) -> Column:
        is_first = ~F.get("arrivals", index - 1)["page"].eqNullSafe(arrival["page"])
        return is_first & arrival["page"].between(1, F.col("expected_pages"))

    subtotals = buckets.withColumn(
        "firsts", F.filter("arrivals", is_first_expected_arrival)
    ).select(
        "pull_id",
        "bucket",
        "expected_pages",
        F.size("firsts").alias("arrived_pages"),
        F.array_max("firsts.landed_at").alias("last_landed_at"),
    )
    table = VersionedTable(
        pages.sparkSession, output, ["pull_id"], _PULLS_PER_KEY_RANGE
    )
    return start_bucketed_aggregation(
        subtotals, table, _aggregate_pull_progress, progress, every
    )


def _aggregate_pull_progress(subtotals: DataFrame) -> DataFrame:
    expected_pages = F.max("expected_pages")
    arrived_pages = F.sum("arrived_pages")
    is_complete = (arrived_pages > 0) & (arrived_pages == expected_pages)
    return subtotals.groupBy("pull_id").agg(
        expected_pages.alias("expected_pages"),
        arrived_pages.alias("arrived_pages"),
        is_complete.alias("complete"),
        F.when(is_complete, F.max("last_landed_at")).alias("completed_at"),
    )


def overdue_pulls(
    runs: DataFrame,
    pages: DataFrame,
    output: AnyPath,
    progress: AnyPath,
    every: str | None = None,
    container: str = "bronze",
) -> StreamingQuery:
    """For each pull into ``container``, track how many files landed within an hour of its start.

    A stream-stream outer join would have to finalize each status at a watermark. The streams are unioned
    instead, so a page can arrive before its pull or clear the overdue flag weeks later.
    A pull's files are hashed into buckets. Its start time is stored only in bucket 0 and joined to the others
    when the status is computed, so the state never has more rows than the input.
    """
    num_buckets = _get_file_bucket_count(runs.sparkSession, Location(progress))
    starts = runs.filter(F.col("container") == container).select(
        "pull_id", F.lit(0).alias("bucket"), "started_at"
    )
    file_bucket = F.pmod(F.xxhash64("file_id", "landed_at"), F.lit(num_buckets)).alias(
        "bucket"
    )
    arrivals = pages.select(
        "pull_id", file_bucket, F.struct("file_id", "landed_at").alias("file")
    )
    buckets = (
        arrivals.unionByName(starts, allowMissingColumns=True)
        .groupBy("pull_id", "bucket")
        .agg(
            F.min("started_at").alias("started_at"),
            F.collect_set("file").alias("files"),
        )
    )
    subtotals = buckets.select(
        "pull_id", "bucket", "started_at", F.col("files.landed_at").alias("landings")
    )
    table = VersionedTable(runs.sparkSession, output, ["pull_id"], _PULLS_PER_KEY_RANGE)
    return start_bucketed_aggregation(
        subtotals, table, _aggregate_pull_status, progress, every
    )


def _get_file_bucket_count(spark: SparkSession, progress: Location) -> int:
    """Return the bucket count, which equals the state partition count. Both are fixed on the stream's first run."""
    count_file = progress / "file-buckets"
    if not count_file.exists():
        progress.make_folder()
        count_file.write_bytes(str(get_shuffle_partitions(spark)).encode())
    return int(count_file.read_bytes())


def _aggregate_pull_status(subtotals: DataFrame) -> DataFrame:
    """Compute pull status from per-bucket on-time counts, so only start times and counts shuffle to a single task."""
    join_keys = ["pull_id", "bucket"]
    started_at = (
        F.min("started_at").over(Window.partitionBy("pull_id")).alias("started_at")
    )
    start_times = subtotals.select(*join_keys, started_at).filter(
        F.isnotnull("started_at")
    )
    on_time_arrivals = F.filter(
        "landings",
        lambda ts: ts.between(F.col("started_at"), _hour_after("started_at")),
    )
    buckets = (
        subtotals.drop("started_at")
        .join(start_times, join_keys)
        .withColumn("timely", on_time_arrivals)
    )
    on_time_count = F.sum(F.size("timely"))
    return buckets.groupBy("pull_id").agg(
        F.min("started_at").alias("started_at"),
        on_time_count.alias("timely_files"),
        F.min(F.array_min("timely")).alias("first_landed_at"),
        (on_time_count == 0).alias("overdue"),
    )
