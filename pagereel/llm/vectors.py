"""Shared vector search utilities: pack vectors into blocks, cross join the blocks, and rank the results.

Vector DataFrames must have ``vec_id`` and ``embedding`` columns; other columns are ignored.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagereel.session import get_shuffle_partitions

VALUES_PER_SHARD = 1 << 20
VALUES_PER_QUERY_BLOCK = 1 << 19
_QUERIES_PER_BATCH = 512
_SCORES_PER_BATCH = 1 << 21


class VectorBlocks(NamedTuple):
    """Rows of a block ``number`` below ``count`` and a ``pack`` of same-dimension vectors or an index over them."""

    rows: DataFrame
    count: int


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a vector that has no null, infinite or NaN components."""
    is_finite = F.forall(
        "embedding",
        lambda value: value.isNotNull() & (F.abs(value.cast("double")) < float("inf")),
    )
    return vectors.filter(F.isnotnull("vec_id") & is_finite).select(
        F.col("vec_id").cast("bigint"), "embedding"
    )


def required_block_count(vectors: DataFrame, values_per_block: int) -> int:
    (num_values,) = vectors.agg(F.sum(F.size("embedding") + 1)).first()
    return (num_values or 0) // values_per_block + 1


def pack(vectors: DataFrame, num_blocks: int) -> VectorBlocks:
    """Hash-partition distinct rows into blocks, so identical vectors with different ids spread across all blocks."""
    bucket = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_blocks)).alias(
        "number"
    )
    blocks = vectors.groupBy(bucket, F.size("embedding")).agg(
        F.collect_set(F.struct(*vectors.columns)).alias("pack")
    )
    return VectorBlocks(
        blocks.select("number", F.sort_array("pack").alias("pack")), num_blocks
    )


def unpack(block: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's ids in ascending order and a matrix with one row per vector."""
    ids = block.values.field("vec_id").to_numpy()
    values = block.values.field("embedding").flatten().to_numpy()
    return ids, values.reshape(len(ids), len(values) // len(ids))


def cross_join_blocks(shards: VectorBlocks, queries: VectorBlocks) -> DataFrame:
    """Return a (``shard``, ``queries``) row for every pair of blocks, distributed evenly across partitions.

    Neither side is broadcast, because both grow with the data.
    """
    num_partitions = min(
        shards.count * queries.count, get_shuffle_partitions(shards.rows.sparkSession)
    )
    block_id = F.col("number")
    stride = F.lit(queries.count)

    def replicate_blocks(
        blocks: VectorBlocks, join_keys: Column, name: str
    ) -> DataFrame:
        replicas = blocks.rows.select(
            F.explode(join_keys.cast("array<int>")).alias("cell"),
            F.col("pack").alias(name),
        )
        return replicas.repartitionById(num_partitions, "cell")

    left = replicate_blocks(
        shards, F.sequence(block_id * stride, (block_id + 1) * stride - 1), "shard"
    )
    right = replicate_blocks(
        queries,
        F.sequence(block_id, F.lit(shards.count * queries.count - 1), stride),
        "queries",
    )
    return left.join(right.hint("merge"), "cell").select("shard", "queries")


def iter_block_pairs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.ListScalar]]:
    """Iterate over the (shard, query block) pairs produced by ``cross_join_blocks``."""
    return (pair for batch in batches for pair in zip(batch["shard"], batch["queries"]))


def chunk_queries(num_queries: int, num_vectors: int) -> Iterator[slice]:
    """Split the queries into slices small enough for their score matrix against a shard to fit in memory."""
    chunk_size = min(_SCORES_PER_BATCH // num_vectors + 1, _QUERIES_PER_BATCH)
    return (
        slice(start, start + chunk_size) for start in range(0, num_queries, chunk_size)
    )


def rank_results(scored: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``; smaller ids win ties."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
