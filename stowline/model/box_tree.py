"""A k-d tree for batched nearest-neighbour search over compact feature vectors.

A compact vector holds four scaled numeric features and the indices of two one-hot encoded features,
with -1 for an unseen category. All distances are squared Euclidean distances between the expanded
vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

NUM_NUMERIC_FEATURES = 4
UNSEEN = -1

_QUERIES_PER_BLOCK = 4096


def squared_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute squared distances. A category mismatch adds 2, or 1 if the query's is unseen."""
    distances = sum(
        (queries[..., axis] - points[..., axis]) ** 2
        for axis in range(NUM_NUMERIC_FEATURES)
    )
    for axis in range(NUM_NUMERIC_FEATURES, queries.shape[-1]):
        penalty = np.where(queries[..., axis] == UNSEEN, 1.0, 2.0)
        distances = distances + (queries[..., axis] != points[..., axis]) * penalty
    return distances


@dataclass(frozen=True)
class BoxTree:
    """An array-backed k-d tree rooted at node 0. Each node covers the points ``order[start:end]``.

    A node's children are ``child`` and ``child + 1``; a leaf has ``child`` 0. Points greater than
    ``cut`` along ``axis`` go to the second child. ``low`` and ``high`` define the bounding box.
    """

    points: np.ndarray
    order: np.ndarray
    spans: np.ndarray
    child: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: int) -> BoxTree:
        """Bisect nodes on their widest axis, categorical axes first, down to ``leaf_size``."""
        order = np.arange(len(points))
        spans, nodes = [(0, len(points))], []
        for start, end in spans:
            point_ids = order[start:end]
            node_points = points[point_ids]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            extents = high - low
            extents[NUM_NUMERIC_FEATURES:] = np.where(
                extents[NUM_NUMERIC_FEATURES:] > 0, np.inf, 0
            )
            axis = int(extents.argmax())
            threshold = min(
                (low[axis] + high[axis]) / 2, np.nextafter(high[axis], -np.inf)
            )
            should_split = len(point_ids) > leaf_size and extents[axis] > 0
            nodes.append(
                (len(spans) if should_split else 0, axis, threshold, low, high)
            )
            if should_split:
                is_right = node_points[:, axis] > threshold
                order[start:end] = np.concatenate(
                    [point_ids[~is_right], point_ids[is_right]]
                )
                middle = end - int(is_right.sum())
                spans += [(start, middle), (middle, end)]
        return cls(
            points, order, np.array(spans), *map(np.array, zip(*nodes, strict=True))
        )

    def widened(
        self, leaves: np.ndarray, lows: np.ndarray, highs: np.ndarray
    ) -> BoxTree:
        """Return a copy with new leaf bounds, e.g. to cover more points, propagated to the root."""
        low, high = self.low.copy(), self.high.copy()
        low[leaves], high[leaves] = lows, highs
        for node in np.flatnonzero(self.child)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            low[node], high[node] = low[children].min(axis=0), high[children].max(
                axis=0
            )
        return replace(self, low=low, high=high)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(vectors), dtype=np.int64)
        while len(active := np.flatnonzero(self.child[nodes])):
            current = nodes[active]
            nodes[active] = self.child[current] + (
                vectors[active, self.axis[current]] > self.cut[current]
            )
        return nodes

    def other_leaves_within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the ids of queries from other leaves whose radius overlaps it."""
        query_leaves = self.leaf_of(queries)
        stack = [(0, np.arange(len(queries)))]
        while stack:
            node, query_ids = stack.pop()
            vectors = queries[query_ids]
            closest_in_box = np.minimum(
                np.maximum(vectors, self.low[node]), self.high[node]
            )
            box_distances = squared_distances(vectors, closest_in_box)
            query_ids = query_ids[
                (box_distances < radii[query_ids]) & (query_leaves[query_ids] != node)
            ]
            if len(query_ids) and self.child[node]:
                stack += [
                    (self.child[node], query_ids),
                    (self.child[node] + 1, query_ids),
                ]
            elif len(query_ids):
                yield node, query_ids

    def nearest(
        self, queries: np.ndarray, k: int, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and indices of each query's ``k`` nearest neighbours.

        Results are exact within the query's radius. Unfilled slots have an infinite distance.
        """
        distances = np.full((len(queries), k), np.inf)
        neighbour_ids = np.zeros((len(queries), k), dtype=np.int64)
        radii = radii.copy()

        def search_leaf(leaf: int, query_ids: np.ndarray) -> None:
            point_ids = self.order[slice(*self.spans[leaf])]
            for start in range(0, len(query_ids), _QUERIES_PER_BLOCK):
                block = query_ids[start : start + _QUERIES_PER_BLOCK]
                new_distances = squared_distances(
                    queries[block, None], self.points[None, point_ids]
                )
                merged_distances = np.hstack([distances[block], new_distances])
                merged_ids = np.hstack(
                    [
                        neighbour_ids[block],
                        np.broadcast_to(point_ids, new_distances.shape),
                    ]
                )
                top_k = np.argsort(merged_distances, axis=1, kind="stable")[:, :k]
                distances[block] = np.take_along_axis(merged_distances, top_k, axis=1)
                neighbour_ids[block] = np.take_along_axis(merged_ids, top_k, axis=1)
                radii[block] = np.minimum(radii[block], distances[block, -1])

        query_leaves = self.leaf_of(queries)
        ids_by_leaf = np.argsort(query_leaves, kind="stable")
        leaves, starts = np.unique(query_leaves[ids_by_leaf], return_index=True)
        for leaf, query_ids in zip(
            leaves, np.split(ids_by_leaf, starts)[1:], strict=True
        ):
            search_leaf(leaf, query_ids)
        for leaf, query_ids in self.other_leaves_within(queries, radii):
            search_leaf(leaf, query_ids)
        return distances, neighbour_ids
