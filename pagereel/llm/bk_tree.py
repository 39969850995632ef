"""Array-backed BK-trees for Hamming distance search over 64-bit values (Burkhard and Keller, CACM 1973)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from pagereel.llm.arrays import expand_ranges, chunk_slices, run_starts

# Leaves room for a distance of up to 64 with a radius of up to 64 on either side.
_EDGES_PER_NODE = 256
_VISITS_PER_BATCH = 1 << 18


class Forest(NamedTuple):
    """One BK-tree per key. Nodes are indexed in level order, so the roots come first, sorted by key.

    Each non-root node has an entry in the sorted ``edges`` array, encoded as ``parent_index * _EDGES_PER_NODE``
    plus its distance to the parent. All values in that node's subtree are at the same distance from the parent.
    """

    keys: np.ndarray
    values: np.ndarray
    edges: np.ndarray


def build_forest(keys: np.ndarray, values: np.ndarray) -> Forest:
    """Build all trees together, one level at a time. Requires at least one value."""
    levels, n_nodes = [], 0
    branch = keys
    while len(values):
        order = np.argsort(branch, kind="stable")
        keys = keys[order]
        values = values[order]
        branch = branch[order]
        is_node = run_starts(branch)
        levels.append(
            Forest(
                keys[is_node],
                values[is_node],
                branch[is_node] if n_nodes else branch[:0],
            )
        )
        parent_idx = np.cumsum(is_node) - 1
        branch = (n_nodes + parent_idx) * _EDGES_PER_NODE + _hamming_distance(
            values, values[is_node][parent_idx]
        )
        keys = keys[~is_node]
        values = values[~is_node]
        branch = branch[~is_node]
        n_nodes += int(is_node.sum())
    return Forest(*map(np.concatenate, zip(*levels)))


def search(
    forest: Forest, keys: np.ndarray, values: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield bounded-size batches of query and node indices for pairs that share a key and are within ``radius``.

    By the triangle inequality, only edges within ``radius`` of the query-to-node distance need to be traversed.
    """
    n_roots = len(forest.values) - len(forest.edges)
    root_idx = np.searchsorted(forest.keys[:n_roots], keys).clip(max=n_roots - 1)
    stack = [
        (
            np.arange(len(keys)),
            root_idx,
            (forest.keys[root_idx] == keys).astype(np.int64),
        )
    ]
    while stack:
        query_idx, node_starts, node_counts = stack.pop()
        range_idx, node_idx = expand_ranges(node_starts, node_counts)
        query_idx = query_idx[range_idx]
        distances = _hamming_distance(values[query_idx], forest.values[node_idx])
        yield query_idx[distances <= radius], node_idx[distances <= radius]

        target_edges = node_idx * _EDGES_PER_NODE + distances
        starts = np.searchsorted(forest.edges, target_edges - radius)
        n_children = (
            np.searchsorted(forest.edges, target_edges + radius, "right") - starts
        )
        query_idx, starts, n_children = (
            query_idx[n_children > 0],
            starts[n_children > 0] + n_roots,
            n_children[n_children > 0],
        )
        stack += [
            (query_idx[chunk], starts[chunk], n_children[chunk])
            for chunk in chunk_slices(n_children, _VISITS_PER_BATCH)
        ]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64))
