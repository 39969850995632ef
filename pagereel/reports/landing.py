"""Landing area audits over a table with ``file_path``, ``landed_at`` and ``body`` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagereel.functions.dates import seconds_between
from pagereel.functions.page_files import file_kind, file_page, file_timestamp
from pagereel.operators.joins import join_groups
from pagereel.scratch import materialize

LATE_AFTER_SECONDS = 3600


def daily_inventory(files: DataFrame) -> DataFrame:
    """Summarize file volume and fetch-to-upload lag by kind and fetch day."""
    path = F.col("file_path")
    page = F.col("page")
    lag = F.col("lag")
    with_metadata = files.withColumns(
        {
            "kind": file_kind(path),
            "stamp": file_timestamp(path),
            "page": file_page(path),
        }
    )
    return (
        with_metadata.withColumn(
            "lag", seconds_between(F.col("stamp"), F.col("landed_at"))
        )
        .groupBy("kind", F.to_date("stamp").alias("fetch_day"))
        .agg(
            F.count("*").alias("files"),
            F.count_if(page == 1).alias("first_pages"),
            F.max(page).alias("highest_page"),
            F.sum(F.octet_length("body")).alias("bytes"),
            F.count_if(lag > LATE_AFTER_SECONDS).alias("late_files"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Find files whose body duplicates an earlier file of the same kind, reported as ``original_path``.

    Bodies are read once and compared by SHA-256 digest, so they are never shuffled.
    """
    digests = materialize(
        files.select(
            "file_path",
            "landed_at",
            file_kind(F.col("file_path")).alias("kind"),
            F.sha2("body", 256).alias("digest"),
            F.octet_length("body").cast("bigint").alias("bytes"),
        )
    )
    earliest_path = F.min(F.struct("landed_at", "file_path"))["file_path"]
    groups = digests.groupBy("kind", "digest").agg(
        earliest_path.alias("original_path"), F.count("*").alias("files")
    )
    duplicates = join_groups(
        digests,
        groups.filter(F.col("files") > 1),
        ["kind", "digest"],
        "files",
        "file_path",
    )
    return duplicates.filter(F.col("file_path") != F.col("original_path")).select(
        "file_path", "original_path", "bytes"
    )
