"""Approximate nearest neighbour search by inner product, using one vantage-point tree per shard and norm band."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from pagereel.llm import vectors as blocks
from pagereel.llm.vectors import VectorBlocks
from pagereel.llm.vp_tree import (
    KnnSearch,
    VantageTree,
    build_tree,
    scale_to_unit_ball,
    norm_bands,
)
from pagereel.scratch import materialize

_TREE_SCHEMA = "vantages array<bigint>, radii array<double>, order array<bigint>, bounds array<bigint>"
_BANDS_SCHEMA = f"array<struct<places array<bigint>, {_TREE_SCHEMA}>>"


def build_index(
    vectors: DataFrame,
    leaf_size: int = 128,
    values_per_shard: int = blocks.VALUES_PER_SHARD,
) -> VectorBlocks:
    """Partition the valid vectors into shards and build a tree for each band of similar norms in a shard.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null or non-finite
    component. Rows are deduplicated by id and vector. The index is checkpointed for reuse across searches.
    """

    def build_band(matrix: np.ndarray, indices: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "places": indices,
            **build_tree(scale_to_unit_ball(matrix[indices]), leaf_size)._asdict(),
        }

    bands_type = DataType.fromDDL(_BANDS_SCHEMA)

    @F.arrow_udf(bands_type)
    def index_shards(shards: pa.Array) -> pa.Array:
        matrices = (blocks.unpack(shard)[1].astype(np.float64) for shard in shards)
        bands = [
            [build_band(matrix, indices) for indices in norm_bands(matrix)]
            for matrix in matrices
        ]
        return pa.array(bands, to_arrow_type(bands_type))

    valid_df = _filter_valid_vectors(vectors)
    num_shards = max(
        blocks.required_block_count(valid_df, values_per_shard),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    indexed = F.struct(
        F.col("pack").alias("members"), index_shards("pack").alias("bands")
    )
    return VectorBlocks(
        materialize(blocks.pack(valid_df, num_shards).rows.withColumn("pack", indexed)),
        num_shards,
    )


def nearest_neighbours(
    index: VectorBlocks,
    queries: DataFrame,
    k: int = 20,
    pruning_factor: float = 2.0,
    values_per_block: int = blocks.VALUES_PER_QUERY_BLOCK,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` inner products found per query.

    A ``pruning_factor`` of 1 makes the search exact. Larger values prune more of each tree and may miss a
    neighbour, but never one that is closer by that factor than the last result. Scores are always exact: the
    products of the original components, summed in order in double precision. Ties go to the smaller id.

    Each query is compared with the vectors that have the same dimension and a different id; if there are fewer
    than ``k``, all are returned. Queries that ``build_index`` would skip produce no rows, and queries with the
    same id share one ranking.
    """
    if k < 1 or not 1 <= pruning_factor < float("inf"):
        raise ValueError("Both k and the pruning factor must be at least 1.")

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, block in blocks.iter_block_pairs(batches):
            (ids, points), (query_ids, query_vecs) = blocks.unpack(
                shard["members"]
            ), blocks.unpack(block)
            if points.shape[1] != query_vecs.shape[1]:
                continue
            points, query_vecs = points.astype(np.float64), query_vecs.astype(
                np.float64
            )
            searches = [
                _band_search(band, ids, points, k, pruning_factor)
                for band in shard["bands"]
            ]
            for chunk in blocks.chunk_queries(len(query_vecs), len(points)):
                query_idx, point_idx = _run_searches(
                    searches, query_ids[chunk], query_vecs[chunk]
                )
                scores = sum(
                    left[query_idx] * right[point_idx]
                    for left, right in zip(query_vecs[chunk].T, points.T)
                )
                top_k = _top_k_per_query(query_idx, scores, ids[point_idx], k)
                columns = [
                    query_ids[chunk][query_idx[top_k]],
                    ids[point_idx[top_k]],
                    scores[top_k],
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    valid_df = _filter_valid_vectors(queries)
    block_pairs = blocks.cross_join_blocks(
        index,
        blocks.pack(valid_df, blocks.required_block_count(valid_df, values_per_block)),
    )
    return blocks.rank_results(
        block_pairs.mapInArrow(
            search_shards, "query_id bigint, vec_id bigint, score double"
        ),
        k,
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours retrieved, or 1 if none exist. Use it to tune the pruning factor."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")).distinct()
    (hit_rate,) = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.coalesce("hit", F.lit(0))))
        .first()
    )
    return 1.0 if hit_rate is None else hit_rate


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return blocks.finite_vectors(vectors).where(
        F.exists("embedding", lambda value: value != 0)
    )


def _band_search(
    band: pa.StructScalar,
    ids: np.ndarray,
    points: np.ndarray,
    k: int,
    pruning_factor: float,
) -> tuple[np.ndarray, KnnSearch]:
    """Return the indices of a band's points within their shard, and a k-NN search over the band's tree."""
    indices, *tree = (
        band[name].values.to_numpy() for name in ("places", *VantageTree._fields)
    )
    return indices, KnnSearch(
        VantageTree(*tree),
        ids[indices],
        scale_to_unit_ball(points[indices]),
        k,
        pruning_factor,
    )


def _run_searches(
    searches: list[tuple[np.ndarray, KnnSearch]],
    query_ids: np.ndarray,
    queries: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Search every band and return the matches as parallel arrays of query indices and shard point indices."""
    pairs = []
    for indices, search in searches:
        query_idx, point_idx = search.run(query_ids, queries)
        pairs.append((query_idx, indices[point_idx]))
    return tuple(map(np.concatenate, zip(*pairs)))


def _top_k_per_query(
    query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    order = np.lexsort((ids, -scores, query_idx))
    return order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
