"""Incremental ingestion of a landing directory: flatten each file into a table exactly once, then archive it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pagereel.operators.flatten import flatten_pages
from pagereel.schemas import LANDED_RECORD, QUARANTINED_FILE
from pagereel.scratch import materialize
from pagereel.session import small_file_scan_conf
from pagereel.sinks.files import move_named_files
from pagereel.sinks.parquet import read_parquet_folder
from pagereel.sources.files import FileListing
from pagereel.sources.landing import (
    PAGE_FILE_GLOB,
    validate_files,
    landed_path,
    to_page_files,
    stream_page_files,
    unusable_files,
    select_valid_pages,
)
from pagereel.storage import AnyPath, Location
from pagereel.streaming.runner import has_checkpoint, start

FILES_PER_BATCH = 1_000_000

_TABLES = {"records": LANDED_RECORD, "quarantine": QUARANTINED_FILE}
# Zero-byte files never appear in a micro-batch, so they get a dedicated partition.
_ZERO_BYTE_BATCH = -1


def read_records(spark: SparkSession, output: AnyPath) -> DataFrame:
    """Read the flattened records ingested so far."""
    return _read_batches(spark, Location(output), "records").drop("batch")


def read_quarantine(spark: SparkSession, output: AnyPath) -> DataFrame:
    """Read the files quarantined so far, each with its rejection reason and raw body."""
    return _read_batches(spark, Location(output), "quarantine").drop("batch")


def ingest_landing(
    spark: SparkSession,
    landing: AnyPath,
    output: AnyPath,
    progress: AnyPath,
    archive: AnyPath,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest the page files that have arrived in a flat directory since the last run, and return all records.

    Writes the Parquet tables ``records`` and ``quarantine`` under ``output``. Each batch overwrites its own
    partition in both, so replaying it after a failure is idempotent. Files are moved to ``archive`` only after
    every batch is committed, and only if they are recorded in one of the two tables.
    """
    landing, output, progress = Location(landing), Location(output), Location(progress)
    if (output / "records/batch=0").exists() and not has_checkpoint(progress):
        raise FileExistsError(
            f"{output} was not written by the stream that {progress} tracks."
        )
    for table in _TABLES:
        (output / table).make_folder()
    written_batch_ids: list[int] = []

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = validate_files(batch_df).persist()
        try:
            records = flatten_pages(select_valid_pages(validated)).select(
                LANDED_RECORD.names
            )
            records.write.parquet(
                str(output / f"records/batch={batch_id}"), mode="overwrite"
            )
            unusable_files(validated).write.parquet(
                str(output / f"quarantine/batch={batch_id}"), mode="overwrite"
            )
        finally:
            validated.unpersist()
        written_batch_ids.append(batch_id)

    with small_file_scan_conf(spark):
        files = stream_page_files(spark, landing, files_per_batch)
        start(
            spark, files.writeStream.foreachBatch(write_batch), progress, every=None
        ).awaitTermination()
        file_listing = FileListing(spark, landing, PAGE_FILE_GLOB)
        _quarantine_zero_byte_files(file_listing.zero_byte_names(), landing, output)

    # This high-water mark lets later runs skip batches that are already fully archived.
    archive_marker = progress / "last-archived-batch"
    last_archived = int(archive_marker.read_bytes()) if archive_marker.exists() else -1
    move_named_files(
        _filter_ingested_files(file_listing.names(), landing, output, last_archived),
        landing,
        archive,
    )
    if written_batch_ids:
        archive_marker.write_bytes(str(max(written_batch_ids)).encode())
    return read_records(spark, output)


def _read_batches(spark: SparkSession, output: Location, table: str) -> DataFrame:
    return read_parquet_folder(
        spark,
        output / table,
        StructType([*_TABLES[table], StructField("batch", LongType())]),
    )


def _quarantine_zero_byte_files(
    file_names: DataFrame, landing: Location, output: Location
) -> None:
    quarantined = _read_batches(file_names.sparkSession, output, "quarantine").filter(
        F.col("batch") == _ZERO_BYTE_BATCH
    )
    files = to_page_files(file_names.withColumn("content", F.lit(b"")), landing)
    new_files = materialize(files.join(quarantined, "file_path", "left_anti"))
    if not new_files.isEmpty():
        partition = output / f"quarantine/batch={_ZERO_BYTE_BATCH}"
        unusable_files(validate_files(new_files)).write.parquet(
            str(partition), mode="append"
        )


def _filter_ingested_files(
    file_names: DataFrame, landing: Location, output: Location, after_batch: int
) -> DataFrame:
    """Keep the landing files ingested by a batch later than ``after_batch`` or quarantined as zero-byte files."""
    spark = file_names.sparkSession
    first_records = _read_batches(spark, output, "records").filter(
        F.col("slot").isNull() | (F.col("slot") == 1)
    )
    ingested = (
        first_records.select("file_path", "batch")
        .union(_read_batches(spark, output, "quarantine").select("file_path", "batch"))
        .filter((F.col("batch") > after_batch) | (F.col("batch") == _ZERO_BYTE_BATCH))
    )
    landing_files = file_names.withColumn(
        "file_path", landed_path(landing, F.col("name"))
    )
    return landing_files.join(ingested, "file_path", "left_semi")
