"""Queries that run the corpus operators on a data directory's ``documents``, ``embeddings`` and ``pages`` tables.

When an operator's output is as large as the corpus, its query returns counts and digests instead.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagereel.llm import (
    bpe,
    language,
    lines,
    mixing,
    neighbours,
    simhash,
    substrings,
    token_files,
    top_k,
    urls,
)
from pagereel.llm.pieces import resolve_tokenizer_path
from pagereel.llm.rows import read_with_min_partitions
from pagereel.llm.words import extract_words
from pagereel.scratch import create_work_folder
from pagereel.sources.tables import table_path

URL_RULES = (
    urls.Rule("allow", "com", "/"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def _read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return read_with_min_partitions(spark, table_path(data_dir, table_name))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return each document's word counts and a digest of the remaining words."""
    deduped_df = substrings.remove_repeated_passages(
        _read_table(spark, data_dir, "documents"), min_words=35
    )
    text_digest = F.sha2(F.array_join(extract_words(F.col("text")), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", text_digest.alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose word-level Jaccard similarity to an earlier line is at least 0.8."""
    deduped_df = lines.remove_similar_lines(
        _read_table(spark, data_dir, "documents"), threshold=0.8
    )
    return deduped_df.select("doc_id", "n_lines", "n_removed", "text")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours, by inner product, of each vector whose id is divisible by 20."""
    vectors_df = _read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), k=20
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize vectors to steps of 1/1024 and find the top 10 inner products for each id divisible by 100."""
    vectors_df = top_k.quantize(_read_table(spark, data_dir, "embeddings"), scale=1024)
    return top_k.top_k(vectors_df, vectors_df.filter("vec_id % 100 = 0"), k=10)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and the smallest id in its component (Hamming distance <= 4)."""
    groups_df = simhash.near_duplicate_groups(
        _read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a model trained on the rule-labelled URLs."""
    pages_df = _read_table(spark, data_dir, "pages")
    classified_df = urls.judge_urls(
        pages_df,
        urls.train_url_model(urls.label_by_rules(pages_df, URL_RULES)),
        URL_RULES,
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files under the scratch root, then read them back and summarize each document."""
    output_dir = create_work_folder(spark, "tokens")
    token_files.write_token_files(
        _read_table(spark, data_dir, "documents"),
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
    )
    tokens_df = token_files.read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE, tokenizer_dir))
    decoded_df = bpe.decode(
        bpe.encode(
            _read_table(spark, data_dir, "documents").select("doc_id", "text"), ranks
        ),
        ranks,
    )
    return decoded_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _ids_sha256(F.col("token_ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _ids_sha256(token_ids: Column) -> Column:
    """Compute the SHA-256 of a list of token ids, serialized as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [
                hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            pa.string(),
        )

    return digest(token_ids)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs_df = _read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = language.identify_languages(
        docs_df, language.train_language_model(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document, with source weights cycling through 5, 2, 1 and at most 3 repeats."""
    plan_df = mixing.plan_mix(
        _read_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        share=1.0,
        max_repeats=3,
    )
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
    )
