"""Near-duplicate document detection using SimHash (Charikar, STOC 2002) and BK-trees.

Fingerprints within a small Hamming distance share whole blocks of bits (Manku, Jain and Das Sarma, WWW 2007).
One tree is built per value of each block combination, so a fingerprint is only queried against trees containing it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagereel.llm.bk_tree import Forest, build_forest, search
from pagereel.llm.rows import DOC_KEY, document_key, row_struct
from pagereel.operators.components import connected_components
from pagereel.operators.joins import salted_join_groups, join_groups
from pagereel.scratch import Materializer, materialize, scratch_tables

NODES_PER_FOREST = 100_000
MAX_BROADCAST_NODES = 2_000_000
_HASH_SEED = 42
_NODES_PER_TREE = 256
_MAX_BLOCK_CHOICES = 128


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash of the full text as a signed bigint.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed with XXH64. A bit
    is set if over half of the hashes have it set. Shorter texts form one shingle; null or blank texts hash to zero.
    """

    def hash_text(content: bytes | None) -> int:
        words = (content or b"").lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)))
        hash_bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        majority_bits = hash_bits.sum(axis=0, dtype=np.uint32) > len(hash_bits) // 2
        return int.from_bytes(np.packbits(majority_bits).tobytes(), "big", signed=True)

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([hash_text(content.as_py()) for content in texts], pa.int64())

    return simhash(text.cast("binary"))


def near_duplicate_groups(
    docs_df: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    nodes_per_forest: int = NODES_PER_FOREST,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Null and blank texts have fingerprint zero and are linked as usual.
    Duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if the group has no other id.
    """
    grouped_df = _with_representatives(
        docs_df, shingle_words, max_distance, nodes_per_forest
    )
    return grouped_df.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id``, unchanged, from each group found by ``near_duplicate_groups``.

    Exactly one row is kept per group, even if that id is null or duplicated.
    """
    grouped_df = _with_representatives(
        docs_df, shingle_words, max_distance, NODES_PER_FOREST
    )
    representatives_df = (
        grouped_df.filter(F.struct(*DOC_KEY, "doc_id") == F.col("leader"))
        .select(*DOC_KEY)
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(*DOC_KEY))
    deduped_df = (
        docs_df.select(row_struct(), *document_key())
        .withColumn("repeat", row_number)
        .filter(F.col("repeat") == 1)
    )
    return deduped_df.join(representatives_df, DOC_KEY, "left_semi").select("row.*")


def _with_representatives(
    docs_df: DataFrame, shingle_words: int, max_distance: int, nodes_per_forest: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with the key and id of its group's first document as ``leader``."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle needs a word, and the distance must lie between 0 and 63 bits."
        )
    hashed_df = docs_df.select(
        *document_key(),
        "doc_id",
        fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    )
    hashed_df = materialize(hashed_df)
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY, "doc_id")).alias("first"),
            F.count("*").alias("copies"),
        )
    )
    with scratch_tables(docs_df.sparkSession, "simhash") as materializer:
        edges_df = link_fingerprints(
            distinct_df.select("fingerprint"),
            max_distance,
            materializer,
            nodes_per_forest,
        )
        components_df = connected_components(edges_df).toDF("fingerprint", "component")

    by_component = components_df.join(distinct_df, "fingerprint").groupBy("component")
    representatives_df = by_component.agg(
        F.min("first").alias("leader"), F.count("*").alias("members")
    )
    linked_df = join_groups(
        components_df,
        representatives_df,
        ["component"],
        size="members",
        spread_by="fingerprint",
    )
    groups_df = distinct_df.join(linked_df, "fingerprint", "left").select(
        "fingerprint", "copies", F.coalesce("leader", "first").alias("leader")
    )
    return join_groups(
        hashed_df,
        groups_df,
        ["fingerprint"],
        size="copies",
        spread_by="doc",
        rows_per_salt=100,
    )


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    materializer: Materializer,
    nodes_per_forest: int = NODES_PER_FOREST,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return edges ``a``, ``b`` that span each connected component of the distinct ``fingerprint`` values.

    Trees are hash-partitioned into shards, and each shard's forest is searched locally. A skewed shard is split
    into several forests, which are broadcast so the shard's other parts can search them; above
    ``max_broadcast_nodes`` a sort-merge join is used instead.
    """
    num_fingerprints = fingerprints_df.count()
    parallelism = fingerprints_df.sparkSession.sparkContext.defaultParallelism
    masks = block_masks(num_fingerprints, max_distance)
    num_shards = max(2 * num_fingerprints * len(masks) // nodes_per_forest, parallelism)
    tree_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    nodes_df = fingerprints_df.select(
        "fingerprint", F.explode(F.array(*tree_keys)).alias("key")
    )
    nodes_df = nodes_df.withColumn("shard", F.pmod("key", F.lit(num_shards)))

    part_counts_df = nodes_df.groupBy("shard").agg(
        F.ceil(F.count("*") / nodes_per_forest).alias("parts")
    )
    nodes_df = nodes_df.join(
        salted_join_groups(part_counts_df.filter(F.col("parts") > 1)), "shard", "left"
    )
    nodes_df = nodes_df.select(
        "shard",
        F.pmod(F.xxhash64("fingerprint"), "parts").alias("part"),
        "key",
        "fingerprint",
    )
    schema = "shard bigint, part bigint, keys array<bigint>, values array<bigint>, edges array<bigint>"
    forests_df = materializer(
        nodes_df.groupBy("shard", "part").applyInArrow(_build_forest_table, schema)
    )
    forests_df = forests_df.select(
        "shard", "part", F.struct(*Forest._fields).alias("forest")
    )

    searches_df = forests_df.select(
        "shard",
        "part",
        "forest",
        F.col("part").alias("asker"),
        F.col("forest").alias("queries"),
    )
    skewed_df = searches_df.filter(F.isnotnull("part"))
    (num_skewed_nodes,) = skewed_df.agg(F.sum(F.size("forest.values"))).first()
    if num_skewed_nodes:
        trees_df = skewed_df.select("shard", "part", "forest")
        trees_df = (
            F.broadcast(trees_df)
            if num_skewed_nodes <= max_broadcast_nodes
            else trees_df.hint("merge")
        )
        cross_part_df = (
            skewed_df.select("shard", "asker", "queries")
            .join(trees_df, "shard")
            .filter(F.col("asker") < F.col("part"))
        )
        searches_df = searches_df.unionByName(cross_part_df)
    repartitioned_df = searches_df.repartition(num_shards, "shard", "part", "asker")
    find_edges = partial(_find_spanning_edges, radius=max_distance)
    return (
        repartitioned_df.select("forest", "queries")
        .mapInArrow(find_edges, "a bigint, b bigint")
        .distinct()
    )


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two values within ``max_distance`` bits are equal under at least one.

    Larger inputs get more and wider masks, which keeps the trees small without changing which pairs match.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints >> (64 * (num_blocks - max_distance) // num_blocks)
        > _NODES_PER_TREE
        and comb(num_blocks + 1, max_distance) <= _MAX_BLOCK_CHOICES
    ):
        num_blocks += 1
    block_bits = [
        (1 << 64 * (i + 1) // num_blocks) - (1 << 64 * i // num_blocks)
        for i in range(num_blocks)
    ]
    masks = [
        sum(combination)
        for combination in combinations(block_bits, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_forest_table(nodes: pa.Table) -> pa.Table:
    forest = build_forest(nodes["key"].to_numpy(), nodes["fingerprint"].to_numpy())
    arrays = {
        name: pa.array([values], pa.list_(pa.int64()))
        for name, values in forest._asdict().items()
    }
    return pa.table({"shard": nodes["shard"][:1], "part": nodes["part"][:1], **arrays})


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Search each forest for its queries, merging matches with union-find to emit at most one edge per value."""
    for pair in (
        pair for batch in batches for pair in zip(batch["forest"], batch["queries"])
    ):
        forest, queries = (
            Forest(*(side[name].values.to_numpy() for name in Forest._fields))
            for side in pair
        )
        values, inverse = np.unique(
            np.concatenate([forest.values, queries.values]), return_inverse=True
        )
        roots = np.arange(len(values))
        for query_idx, match_idx in search(
            forest, queries.keys, queries.values, radius
        ):
            roots = _union_pairs(
                roots, inverse[len(forest.values) + query_idx], inverse[match_idx]
            )
        non_root_idx = np.flatnonzero(roots != np.arange(len(values)))
        yield pa.record_batch(
            {"a": values[roots[non_root_idx]], "b": values[non_root_idx]}
        )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each ``left``, ``right`` pair and return every element's root (its set's smallest member)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
