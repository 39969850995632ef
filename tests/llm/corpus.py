"""Helpers for building small test corpora. All texts, URLs and vectors in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import Row, StructType
from pyspark.sql.pandas.types import to_arrow_schema

SYLLABLES = {
    "en": ["th", "ing", "wh", "ed", "ly", "sh", "ea", "ou"],
    "de": ["sch", "ü", "keit", "ung", "pf", "ß", "ie", "tz"],
    "el": ["κα", "λο", "ψη", "μέ", "ρα", "θι", "ου", "ξε"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "no\u00a0break and\u2003wide\u0085spaces \x1c stay\0inside",
    "ÀÉ İ ẞ Σ 中文字 😀 e\u0301",
    "it's  they'll\n\n 12,345.60 <|endoftext|> ...",
]
_EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\x0b\x1c\x85\xa0\u2003\u3000\0'.,_1٣aZéß中😀\u0301",
    " ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
# Generates texts that exercise the boundary cases of a tokenizer's split pattern.
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=30
).map("".join)
# Intermediate column names used by the operators, plus one name that requires quoting.
COLLIDING_COLUMN_NAMES = (
    "row doc variant spans cut kept lines blank first leader repeat fingerprint origin salt draw position smaller "
    "block owner id bytes probability number pack cell floor rank digest a.b"
).split()


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def stored(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 6)))
        for _ in range(num_words)
    )


def with_colliding_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns for testing name collisions, each with its own name as a literal value."""
    return df.select(
        "*",
        *[
            F.lit(name).alias(name)
            for name in (*COLLIDING_COLUMN_NAMES, *extra_columns)
        ],
    )


def assert_colliding_columns_preserved(rows: list[Row]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES
    )
