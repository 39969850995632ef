"""Read and validate page files in the landing zone."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagereel.functions.documents import is_blank, is_json_object, parse_json_object
from pagereel.schemas import PAGE
from pagereel.sources.files import BINARY_FILE_FORMAT, FileListing, base_name
from pagereel.sources.tables import UNLIMITED_FILE_AGE_OPTIONS
from pagereel.storage import AnyPath, Location

PAGE_FILE_GLOB = "*.json"
STATUS_OK = "ok"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def landed_path(folder: Location, name: Column) -> Column:
    """Build the relative path that identifies a file in tables: ``raw/{kind}/{name}`` or ``{container}/{name}``."""
    return F.concat(
        F.lit(re.search(r"(?<=/)(raw/)?[^/]+$", str(folder))[0] + "/"), name
    )


def to_page_files(contents_df: DataFrame, folder: Location) -> DataFrame:
    """Convert the ``name`` and ``content`` of a folder's files to ``file_path`` and ``body``."""
    file_path = landed_path(folder, F.col("name"))
    body = F.col("content").cast("string")
    return contents_df.select(file_path.alias("file_path"), body.alias("body"))


def read_page_files(
    spark: SparkSession, folder: AnyPath, pattern: str = PAGE_FILE_GLOB
) -> DataFrame:
    """Read the ``file_path`` and full ``body`` of each page file in a flat folder, single-line or pretty-printed."""
    return to_page_files(
        FileListing(spark, folder, pattern).contents(), Location(folder)
    )


def stream_page_files(
    spark: SparkSession, folder: Location, files_per_batch: int
) -> DataFrame:
    """Stream the ``file_path`` and full ``body`` of incoming page files of any age. Zero-byte files are skipped."""
    reader = spark.readStream.options(
        pathGlobFilter=PAGE_FILE_GLOB,
        maxFilesPerTrigger=files_per_batch,
        **UNLIMITED_FILE_AGE_OPTIONS,
    )
    files_df = reader.load(str(folder), BINARY_FILE_FORMAT, _BINARY_FILE_SCHEMA)
    return to_page_files(files_df.withColumn("name", base_name("path")), folder)


def validate_files(files_df: DataFrame, schema: StructType = PAGE) -> DataFrame:
    """Parse each ``body`` and assign the file the first ``status`` that applies:

    * ``blank``: empty or whitespace only;
    * ``not_json``: not a single, complete UTF-8 JSON object;
    * ``wrong_type``: a value in any record does not match the type declared in the schema;
    * ``no_page``: an object without a page number, such as an error response;
    * ``ok``.

    Valid files populate the schema's columns; invalid files keep their raw ``body`` as bytes.
    Also supports streaming DataFrames.
    """
    body, document = F.col("body"), F.col("document")
    # The explode blocks predicate pushdown; otherwise each downstream filter would parse the body again.
    parsed_df = files_df.select(
        "file_path",
        body,
        F.explode(F.array(parse_json_object(body, schema))).alias("document"),
    )
    is_valid = document["page"].isNotNull()
    status = (
        F.when(is_valid, STATUS_OK)
        .when(document.isNotNull(), "no_page")
        .when(is_blank(body), "blank")
        .when(is_json_object(body), "wrong_type")
        .otherwise("not_json")
    )
    return parsed_df.select(
        "file_path",
        status.alias("status"),
        *[F.when(is_valid, document[name]).alias(name) for name in schema.names],
        F.when(~is_valid, body.cast("binary")).alias("body"),
    )


def select_valid_pages(validated_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and the parsed page columns for the files that passed ``validate_files``."""
    return validated_df.filter(F.col("status") == STATUS_OK).drop("status", "body")


def unusable_files(validated_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``status`` and ``body`` for the files that failed ``validate_files``."""
    return validated_df.filter(F.col("status") != STATUS_OK).select(
        "file_path", "status", "body"
    )


def read_pages(
    spark: SparkSession, folder: AnyPath, schema: StructType = PAGE
) -> DataFrame:
    """Read a folder's valid pages for ad hoc inspection. Jobs use ``triage``, which also retains invalid files."""
    return select_valid_pages(
        validate_files(
            to_page_files(
                FileListing(spark, folder, PAGE_FILE_GLOB).scanned(), Location(folder)
            ),
            schema,
        )
    )
