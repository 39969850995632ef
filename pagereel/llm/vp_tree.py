"""Vantage-point tree (Yianilos, SODA 1993) for batched maximum inner product search.

The inner product is not a metric. After scaling vectors into the unit ball and adding a coordinate to put them on
the unit sphere, a smaller query distance is equivalent to a larger inner product (Neyshabur and Srebro, ICML 2015).
"""

from typing import NamedTuple

import numpy as np

# Bounds on the rounding error of a cosine and of the distance derived from it.
_COSINE_ERROR = 1e-12
_DISTANCE_ERROR = 1e-5
# Maximum ratio between the largest and smallest norm in one tree.
_NORM_RATIO = 1.25


class VantageTree(NamedTuple):
    """A complete binary tree in which node ``i`` has the inner child ``2i + 1`` and the outer child ``2i + 2``.

    Half of an internal node's points lie within ``radii[i]`` of the point ``vantages[i]``, and the rest are at
    least that far away. ``order`` holds the point indices grouped by leaf, and ``bounds`` holds the leaf offsets.
    """

    vantages: np.ndarray
    radii: np.ndarray
    order: np.ndarray
    bounds: np.ndarray


def norm_bands(vectors: np.ndarray) -> list[np.ndarray]:
    """Group vector indices into bands of similar norm, each of which needs its own tree.

    Scaling by a much larger norm would cluster the other vectors at the pole of the sphere, nearly equidistant
    from every query. An approximate search would then be as likely to prune the best matches as the worst.
    """
    norms = _norms(vectors)
    order = np.argsort(norms, kind="stable")
    norms, end, bands = norms[order], len(order), []
    while end:
        start = np.searchsorted(norms, norms[end - 1] / _NORM_RATIO)
        bands.append(np.sort(order[start:end]))
        end = start
    return bands


def scale_to_unit_ball(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors).max()


def _norms(vectors: np.ndarray) -> np.ndarray:
    # Use hypot because squaring very small components would underflow to zero.
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt((2 - 2 * cosines).clip(min=0))


def build_tree(points: np.ndarray, leaf_size: int) -> VantageTree:
    """Build a tree by bisecting unit-ball points around random vantage points until leaves fit ``leaf_size``."""
    augmented = np.column_stack(
        [points, np.sqrt((1 - (points**2).sum(axis=1)).clip(min=0))]
    )
    rng = np.random.default_rng(0)
    vantages = []
    radii = []
    level = [np.arange(len(points))]
    while len(points) > max(leaf_size, 2) * len(level):
        next_level = []
        for point_idx in level:
            vantages.append(rng.choice(point_idx))
            distances = _distance(augmented[point_idx] @ augmented[vantages[-1]])
            by_distance = np.argsort(distances, kind="stable")
            middle = len(point_idx) // 2
            radii.append(distances[by_distance[middle]])
            next_level += np.split(point_idx[by_distance], [middle])
        level = next_level
    bounds = np.cumsum([0, *map(len, level)])
    return VantageTree(
        np.array(vantages, np.int64),
        np.array(radii, np.float64),
        np.concatenate(level),
        bounds,
    )


class KnnSearch:
    """Search for the ``k`` nearest neighbours of each query, excluding points with the query's id.

    By the triangle inequality, the distance to a node's sphere is a lower bound for all points on its other side.
    That subtree is pruned if the bound times ``pruning_factor`` exceeds the current kth-nearest distance.
    """

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        points: np.ndarray,
        k: int,
        pruning_factor: float,
    ):
        self._tree = tree
        self._ids = ids
        self._points = points
        self._k = k
        self._factor = pruning_factor
        self.points_scored = 0

    def run(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return query and point indices of the top ``k`` matches found per query, including possible ties."""
        self._query_ids, self._queries = query_ids, queries / np.linalg.norm(
            queries, axis=1, keepdims=True
        )
        # Running top-k cosines per query, with the smallest in column 0.
        self._best = np.full((len(queries), self._k), -np.inf)
        self._found = []
        all_query_idx = np.arange(len(queries))
        initial_bounds = np.full(len(queries), -np.inf)
        # Scan each query's home leaf (the one containing it) first to get an initial pruning radius.
        self._visit(0, all_query_idx, initial_bounds, home_only=True)
        self._visit(0, all_query_idx, initial_bounds, home_only=False)
        query_idx, point_idx, cosines = map(np.concatenate, zip(*self._found))
        in_top_k = cosines >= self._best[query_idx, 0] - _COSINE_ERROR
        return query_idx[in_top_k], point_idx[in_top_k]

    def _visit(
        self, node: int, query_idx: np.ndarray, bounds: np.ndarray, home_only: bool
    ) -> None:
        """Search a subtree. ``bounds`` holds each query's lower distance bound, negative if it is inside the node."""
        radius = (
            -1
            if home_only
            else _distance(self._best[query_idx, 0]) / self._factor + _DISTANCE_ERROR
        )
        is_leaf = node >= len(self._tree.vantages)
        is_active = (bounds <= radius) & ((bounds >= 0) | home_only | (not is_leaf))
        query_idx = query_idx[is_active]
        bounds = bounds[is_active]
        if not len(query_idx):
            return
        if is_leaf:
            self._scan(node - len(self._tree.vantages), query_idx)
            return
        margin = (
            _distance(
                self._queries[query_idx] @ self._points[self._tree.vantages[node]]
            )
            - self._tree.radii[node]
        )
        far_bounds = np.maximum(bounds, np.abs(margin))
        self._visit(
            2 * node + 1, query_idx, np.where(margin < 0, bounds, far_bounds), home_only
        )
        self._visit(
            2 * node + 2, query_idx, np.where(margin < 0, far_bounds, bounds), home_only
        )

    def _scan(self, leaf: int, query_idx: np.ndarray) -> None:
        point_idx = self._tree.order[
            self._tree.bounds[leaf] : self._tree.bounds[leaf + 1]
        ]
        not_self = self._query_ids[query_idx, None] != self._ids[point_idx]
        cosines = np.where(
            not_self, self._queries[query_idx] @ self._points[point_idx].T, -np.inf
        )
        self.points_scored += cosines.size
        self._best[query_idx] = np.partition(
            np.hstack([self._best[query_idx], cosines]), -self._k
        )[:, -self._k :]
        rows, columns = np.nonzero(
            not_self & (cosines >= self._best[query_idx, :1] - _COSINE_ERROR)
        )
        self._found.append(
            (query_idx[rows], point_idx[columns], cosines[rows, columns])
        )
