"""Read CSV exports with an explicit schema. Empty fields, quoted or not, are read as null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pagereel.storage import AnyPath

# RFC 4180 with doubled quotes. Spark's defaults would trim spaces and treat backslash and NUL as escape characters.
CSV_DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(spark: SparkSession, path: AnyPath, schema: StructType) -> DataFrame:
    """Read a CSV file with a header, or a folder of them. The job fails if a header or value does not match the schema.

    Values may contain line breaks, so Spark reads each file in a single task. Use folders for large exports.
    """
    reader = spark.read.options(
        **CSV_DIALECT, lineSep="\n", enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(str(path), schema, header=True, multiLine=True)
