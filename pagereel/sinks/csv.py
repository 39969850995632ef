"""UTF-8 CSV exports that preserve quotes, commas, backslashes, line breaks and leading/trailing spaces."""

import shutil

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pagereel.scratch import scratch_root
from pagereel.sinks.files import force_evaluation
from pagereel.sources.csv import CSV_DIALECT
from pagereel.sources.files import map_files
from pagereel.storage import AnyPath, Location


def _csv_writer(rows: DataFrame) -> DataFrameWriter:
    return rows.write.options(**CSV_DIALECT, lineSep="\n")


def export_csv_folder(rows: DataFrame, folder: AnyPath) -> None:
    """Write a new folder of CSV files, each with a header."""
    _csv_writer(rows).csv(str(folder), header=True)


def export_csv_file(rows: DataFrame, path: AnyPath) -> None:
    """Write one CSV file with one header line. It replaces an earlier export only once it is complete.

    All tasks format their rows in parallel; one then streams the finished parts into the file, as
    a file can have only one writer. For a large table use ``export_csv_folder``.
    """
    spark, target = rows.sparkSession, Location(path)
    target.parent.make_folder()
    with scratch_root(spark).temporary_folder("csv-parts") as staging:
        _csv_writer(rows).csv(str(staging), mode="append")
        parts = [staging / name for name in staging.names() if name.startswith("part-")]
        _concat_part_files(spark, f"{','.join(rows.columns)}\n".encode(), parts, target)


def _concat_part_files(
    spark: SparkSession, header: bytes, parts: list[Location], file: Location
) -> None:
    def concat_parts(_: int) -> tuple[int]:
        # Each task attempt writes its own temporary file, so retries never write to the same file.
        with file.drafting() as temp_file, temp_file.create() as output_stream:
            output_stream.write(header)
            for part_file in parts:
                with part_file.open() as input_stream:
                    shutil.copyfileobj(input_stream, output_stream)
        return (len(parts),)

    force_evaluation(
        map_files(spark.range(1, numPartitions=1), concat_parts, "parts bigint")
    )
