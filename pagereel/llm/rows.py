"""Helpers for reading a corpus, keying its documents and passing input columns through without name collisions."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_KEY = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc bigint, variant bigint"
_NULL_ID_SENTINEL = 2**63 - 1


def read_with_min_partitions(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it has fewer partitions than the default parallelism."""
    df = spark.read.parquet(path)
    min_partitions = spark.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def document_key() -> list[Column]:
    """Return the non-null ``DOC_KEY`` columns used to identify and sort documents.

    Keys sort by ``doc_id``, nulls last. Different texts with the same id are distinguished and ordered by their
    hash; rows with the same id and text share a key.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return [
        doc_id.alias("doc"),
        F.xxhash64("text", F.isnull("text"), F.isnull("doc_id")).alias("variant"),
    ]


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct so an operator can add its own without name collisions."""
    return F.struct("*").alias("row")


def row_struct_without_text() -> Column:
    """Return ``row_struct`` with an empty ``text`` field, for operators that handle the text separately."""
    return F.struct("*").withField("text", F.lit("")).alias("row")


def flatten_row_struct(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the ``results`` columns, replacing any existing columns of the same name."""
    temp_col = f"results_{uuid.uuid4().hex}"
    nested_df = rows.select(
        "row",
        F.struct(*[value.alias(name) for name, value in results.items()]).alias(
            temp_col
        ),
    )
    return (
        nested_df.select("row.*", temp_col)
        .withColumns({name: F.col(temp_col)[name] for name in results})
        .drop(temp_col)
    )
