"""List and read files as DataFrames, and distribute per-file operations across tasks."""

import hashlib
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from pagereel.storage import AnyPath, Location

# Spark's text and JSON sources copy the Hadoop configuration for each file, which costs more than reading a page.
BINARY_FILE_FORMAT = "binaryFile"
# Remote stores have high per-request latency but handle many concurrent requests.
_REMOTE_REQUESTS_PER_TASK = 16
_PATHS_PER_TASK = 5_000


def base_name(path_col: str) -> Column:
    return F.substring_index(path_col, "/", -1)


class FileListing:
    """A non-recursive listing of a folder, computed once by Spark using the session's storage configuration.

    As with all Spark readers, names that start with a dot or an underscore are ignored.
    """

    def __init__(self, spark: SparkSession, folder: AnyPath, pattern: str = "*"):
        self._scan = spark.read.load(
            str(Location(folder)), BINARY_FILE_FORMAT, pathGlobFilter=pattern
        )

    def names(self) -> DataFrame:
        """Return the ``name`` of every file, including zero-byte files.

        Scans skip zero-byte files, so the URIs are parallelized from Spark's file index, without leaving the JVM.
        """
        spark = self._scan.sparkSession
        jvm = spark._jvm
        uris = self._scan._jdf.inputFiles()
        uri_seq = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(uris)
        encoder = jvm.org.apache.spark.sql.Encoders.STRING()
        num_partitions = len(uris) // _PATHS_PER_TASK + 1
        uri_dataset = spark._jsparkSession.createDataset(
            spark._jsc.sc().parallelize(uri_seq, num_partitions, encoder.clsTag()),
            encoder,
        )
        # A plus sign is literal in a URI path, so escape it to stop form decoding from turning it into a space.
        name = F.url_decode(F.replace(base_name("value"), F.lit("+"), F.lit("%2B")))
        return DataFrame(uri_dataset.toDF(), spark).select(name.alias("name"))

    def scanned(self) -> DataFrame:
        """Return the ``name`` and ``content`` of every non-empty file."""
        return self._scan.select(base_name("path").alias("name"), "content")

    def zero_byte_names(self) -> DataFrame:
        """Return the ``name`` of every zero-byte file, which Spark lists but never scans. No files are opened."""
        return self.names().join(self.scanned(), "name", "left_anti")

    def contents(self) -> DataFrame:
        """Return the ``name`` and ``content`` of every file."""
        return self.scanned().unionByName(
            self.zero_byte_names().withColumn("content", F.lit(b""))
        )


def list_files(spark: SparkSession, folder: AnyPath) -> DataFrame:
    """Return the ``name`` of every file in a folder's ``FileListing``."""
    return FileListing(spark, folder).names()


def repartition_file_names(files_df: DataFrame) -> DataFrame:
    """Repartition the ``name`` column across all cores. Each row is tiny but represents a whole file to process."""
    return files_df.select("name").repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "name"
    )


def map_files(
    files_df: DataFrame,
    func: Callable[..., tuple],
    schema: str,
    *accessed_folders: Location,
) -> DataFrame:
    """Call ``func`` with the column values of each row; it must return one row matching ``schema``.

    ``accessed_folders`` are the folders that ``func`` uses; if any is remote, calls run in a thread pool.
    Tasks can be retried, so ``func`` must be idempotent.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    is_remote = not all(folder.is_mounted for folder in accessed_folders)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(_REMOTE_REQUESTS_PER_TASK) as pool:
            map_func = pool.map if is_remote else map
            for batch in batches:
                rows = list(
                    map_func(func, *(column.to_pylist() for column in batch.columns))
                )
                if rows:
                    yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return files_df.mapInArrow(process_batches, output_schema)


def read_named_files(names_df: DataFrame, folder: Location) -> DataFrame:
    """Return the ``name`` and ``content`` of the given files, without listing the potentially large folder."""
    schema = "name string, content binary"
    return map_files(
        repartition_file_names(names_df),
        lambda name: (name, (folder / name).read_bytes()),
        schema,
        folder,
    )


def fingerprint(file: Location) -> tuple[int, str]:
    """Return a file's size and the lowercase hex SHA-256 digest of its content."""
    with file.open() as input_stream:
        return (
            input_stream.size(),
            hashlib.file_digest(input_stream, "sha256").hexdigest(),
        )


def describe_folder(spark: SparkSession, folder: AnyPath) -> DataFrame:
    """Return ``name``, ``bytes`` and ``sha256`` for every file directly in a folder."""
    folder = Location(folder)
    names_df = repartition_file_names(list_files(spark, folder))
    schema = "name string, bytes bigint, sha256 string"
    return map_files(
        names_df, lambda name: (name, *fingerprint(folder / name)), schema, folder
    )
