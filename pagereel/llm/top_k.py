"""Exact top-k search on integer vectors using distributed histogram selection.

Each pass recomputes all pairwise scores and keeps only a per-query histogram of the range containing the kth
score. The bin with that score becomes the range for the next pass, until each bin is a single value. A final
pass returns the scores at or above that value. The score matrix is never sorted, stored or shuffled.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagereel.llm import vectors as blocks
from pagereel.scratch import materialize

_EXACT_BITS_OF_DOUBLE = 53


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``embedding``, with each component ``x`` quantized to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """
    quantized = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    return blocks.finite_vectors(vectors).withColumn("embedding", quantized)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bin_bits: int = 12,
    values_per_shard: int = blocks.VALUES_PER_SHARD,
    values_per_block: int = blocks.VALUES_PER_QUERY_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's ``k`` largest integer inner products.

    Ties are broken by ascending id. Each query is compared with vectors of the same dimension and a different id;
    if there are fewer than ``k``, all are returned. Rows with a null id, vector or component are ignored, but zero
    vectors are included. Rows are deduplicated on id and vector, and queries with the same id share one ranking.
    Raises ``OverflowError`` if a score could overflow a bigint. Each histogram has ``2 ** bin_bits`` bins.
    """
    if k < 1 or bin_bits < 1:
        raise ValueError("Both k and bin_bits must be at least 1.")
    vectors = blocks.finite_vectors(vectors)
    queries = materialize(blocks.finite_vectors(queries))
    (size, max_norm), (query_size, max_query_norm) = _compute_vector_stats(
        vectors
    ), _compute_vector_stats(queries)
    # By the Cauchy-Schwarz inequality, every score fits in a signed integer of this many bits.
    range_bits = int(1.001 * max_norm * max_query_norm).bit_length() + 1
    if range_bits > 63:
        raise OverflowError(
            "The inner products of these vectors may not fit 64 bits; use a smaller scale."
        )
    score = partial(
        _compute_scores,
        arithmetic=np.float64 if range_bits <= _EXACT_BITS_OF_DOUBLE else np.int64,
    )

    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    shards = blocks.pack(vectors, max(size // values_per_shard + 1, parallelism))
    shards = shards._replace(rows=materialize(shards.rows))

    def cross_join_shards(queries_with_floor: DataFrame) -> DataFrame:
        return blocks.cross_join_blocks(
            shards, blocks.pack(queries_with_floor, query_size // values_per_block + 1)
        )

    queries = queries.withColumn("floor", F.lit(-(1 << range_bits - 1)).cast("bigint"))
    while range_bits:
        range_bits = max(range_bits - bin_bits, 0)
        build_histograms = partial(
            _histograms, bins=1 << bin_bits, bin_width_bits=range_bits, k=k
        )
        counts = cross_join_shards(queries).mapInArrow(
            lambda batches: build_histograms(score(batches)),
            "vec_id bigint, bin bigint, n bigint",
        )
        new_floor = F.col("floor") + F.shiftleft("bin", range_bits)
        queries = materialize(
            queries.join(_kth_bins(counts, k), "vec_id")
            .withColumn("floor", new_floor)
            .drop("bin")
        )

    candidates = cross_join_shards(queries).mapInArrow(
        lambda batches: _top_k_candidates(score(batches), k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    return blocks.rank_results(candidates, k)


def _compute_vector_stats(vectors: DataFrame) -> tuple[int, float]:
    """Return the total number of values (ids plus components) and the maximum L2 norm."""
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
    )
    num_values, max_norm = vectors.agg(
        F.sum(F.size("embedding") + 1), F.sqrt(F.max(squared_norm))
    ).first()
    return num_values or 0, max_norm or 0.0


class _Scores(NamedTuple):
    """Scores relative to each query's ``floor``. ``excess`` has one row per query, with -1 for self-matches."""

    query_ids: np.ndarray
    floors: np.ndarray
    ids: np.ndarray
    excess: np.ndarray


def _compute_scores(
    batches: Iterator[pa.RecordBatch], arithmetic: type
) -> Iterator[_Scores]:
    for shard, block in blocks.iter_block_pairs(batches):
        (ids, vectors), (query_ids, queries) = blocks.unpack(shard), blocks.unpack(
            block
        )
        if vectors.shape[1] != queries.shape[1]:
            continue
        vectors = vectors.astype(arithmetic)
        queries = queries.astype(arithmetic)
        floors = block.values.field("floor")
        for chunk in blocks.chunk_queries(len(queries), len(vectors)):
            excess = (queries[chunk] @ vectors.T).astype(np.int64) - floors[
                chunk
            ].to_numpy()[:, None]
            excess[query_ids[chunk, None] == ids] = -1
            yield _Scores(query_ids[chunk], floors[chunk].to_numpy(), ids, excess)


def _histograms(
    scored: Iterator[_Scores], bins: int, bin_width_bits: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's score counts by query and bin, with an overflow bin for scores above the range.

    Bins with at least ``k`` of the shard's scores above them cannot contain the global kth score and are omitted.
    """
    for query_ids, _, _, excess in scored:
        rows, columns = np.nonzero(excess >= 0)
        bin_rank = bins - np.minimum(excess[rows, columns] >> bin_width_bits, bins)
        counts = np.bincount(
            rows * (bins + 1) + bin_rank, minlength=len(excess) * (bins + 1)
        ).reshape(-1, bins + 1)
        rows, bin_rank = np.nonzero((counts > 0) & (counts.cumsum(axis=1) - counts < k))
        yield pa.record_batch(
            {
                "vec_id": query_ids[rows],
                "bin": bins - bin_rank,
                "n": counts[rows, bin_rank],
            }
        )


def _kth_bins(counts: DataFrame, k: int) -> DataFrame:
    """Return the ``bin`` of each query's kth highest score, or of its lowest if it has fewer than ``k``."""
    totals = counts.groupBy("vec_id", "bin").agg(F.sum("n").alias("n"))
    above = F.sum("n").over(
        Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    ) - F.col("n")
    return (
        totals.withColumn("above", above)
        .filter(F.col("above") < k)
        .groupBy("vec_id")
        .agg(F.min("bin").alias("bin"))
    )


def _top_k_candidates(scored: Iterator[_Scores], k: int) -> Iterator[pa.RecordBatch]:
    """Yield all scores above the kth, plus up to ``k`` ties with it per shard, preferring the smallest ids."""
    for query_ids, floors, ids, excess in scored:
        rows, columns = np.nonzero(
            (excess > 0) | ((excess == 0) & ((excess == 0).cumsum(axis=1) <= k))
        )
        scores = excess[rows, columns] + floors[rows]
        yield pa.record_batch(
            {"query_id": query_ids[rows], "vec_id": ids[columns], "score": scores}
        )
