"""Turn raw documents into the token ids of a deduplicated, weighted training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but the last
preserve their input columns, whatever their names. Every stage processes full texts, accepts nulls in any
column, breaks ties by ``doc_id`` and returns no rows for empty input. To run the full pipeline:

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagereel.llm import bpe
from pagereel.llm.language import filter_by_language, train_language_model
from pagereel.llm.lines import remove_similar_lines
from pagereel.llm.mixing import mix_sources
from pagereel.llm.pieces import resolve_tokenizer_path
from pagereel.llm.queries import RANKS_FILE, SOURCE_WEIGHTS
from pagereel.llm.rows import (
    read_with_min_partitions,
    row_struct_without_text,
    flatten_row_struct,
)
from pagereel.llm.simhash import drop_near_duplicates
from pagereel.scratch import create_work_folder
from pagereel.session import build_session
from pagereel.sources.tables import table_path
from pagereel.storage import AnyPath, Location

# By the last stage the executor heaps have reached their maximum size, leaving less memory for Python workers.
_BPE_BLOCK_BYTES = 2 << 20


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the ``lang`` labels and keep the confidently classified documents.

    Texts that are null or contain no letters are dropped. Duplicate rows are classified independently.
    Unlabelled documents are classified too, but if no document has a label, the input is returned unfiltered.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, update ``n_chars``, and drop documents that lose every line.

    Null and blank texts have no lines and are kept. Rows with the same ``doc_id`` and ``text`` get the same result.
    """
    deduped_df = remove_similar_lines(
        docs.select(row_struct_without_text(), "doc_id", "text")
    )
    filtered_df = deduped_df.filter(
        (F.col("n_removed") < F.col("n_lines")) | (F.col("n_lines") == 0)
    )
    return flatten_row_struct(
        filtered_df, text=F.col("text"), n_chars=F.length("text").cast("bigint")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates. Duplicate rows collapse to one.

    Null and blank texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the source weights. Null counts as a source.

    Duplicate rows are sampled independently. Null and blank texts add no words but are sampled like any other.
    """
    return mix_sources(docs, SOURCE_WEIGHTS, share=1.0, max_repeats=3)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless``, which flags an exact round trip.

    Null text is treated as empty. Existing columns with these three names are overwritten.
    """
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    hashed_df = docs.select(row_struct_without_text(), "doc_id", "text", digest)
    return flatten_row_struct(
        bpe.decode(bpe.encode(hashed_df, ranks, block_bytes=_BPE_BLOCK_BYTES), ranks),
        token_ids=F.col("token_ids"),
        n_tokens=F.size("token_ids").cast("bigint"),
        lossless=F.sha2("decoded", 256) == F.col("digest"),
    ).drop("text")


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", dedup_lines),
    ("simhash_dedup", dedup_documents),
    ("source_mix", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: AnyPath | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's result is written as Parquet to a new directory in ``output`` (by default under the scratch
    root) and read back. A ``{stage}.done`` marker file records that directory, so an interrupted run restarted
    with the same ``output`` resumes after its last completed stage.
    """
    base_dir = Location(output) if output else create_work_folder(spark, "corpus")
    path = table_path(sf_dir, "documents")
    for name, stage in STAGES:
        done_marker = base_dir / f"{name}.done"
        if not done_marker.exists():
            stage_dir = base_dir.new_folder(name)
            stage(spark, read_with_min_partitions(spark, path), sf_dir).write.mode(
                "append"
            ).parquet(str(stage_dir))
            done_marker.write_bytes(stage_dir.name.encode())
        path = str(base_dir / done_marker.read_bytes().decode())
    return spark.read.parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir, args.output)
