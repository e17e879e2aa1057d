"""A hierarchical navigable small world (HNSW) graph index over the vectors of one shard.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
hierarchical navigable small world graphs" (2018). Searches and insertions are batched, so that
each hop is one vectorized operation. The vectors must be distinct and in random order: each layer
is then simply a prefix of the nodes in the layer below.
"""

from __future__ import annotations

import numpy as np

from stowline.llm.arrays import (
    counts_to_offsets,
    run_boundaries,
    run_indices,
    positions_within_runs,
)

NO_NODE = -1
_SEARCH_BATCH_SIZE = 256


class HnswGraph:
    """An HNSW graph whose fixed-width adjacency lists are stored in the flat ``neighbours`` array.

    Layers are stored bottom first. Each node has ``links`` neighbour slots in the upper layers,
    and twice as many in the bottom layer.
    """

    def __init__(
        self, vectors: np.ndarray, links: int, neighbours: np.ndarray | None = None
    ):
        shapes = [(len(vectors), 2 * links)]
        while shapes[-1][0] >= 2 * links:
            shapes.append((shapes[-1][0] // links, links))
        offsets = counts_to_offsets(
            [num_nodes * num_slots for num_nodes, num_slots in shapes]
        )
        if neighbours is None:
            neighbours = np.full(offsets[-1], NO_NODE, np.int32)
        self.vectors = vectors
        self.neighbours = neighbours
        flat_layers = np.split(neighbours, offsets[1:-1])
        self.layers = [
            layer.reshape(shape)
            for layer, shape in zip(flat_layers, shapes, strict=True)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> HnswGraph:
        """Build the graph, inserting vectors in batches that are small relative to its size."""
        graph, num_inserted = cls(vectors, links), 1
        for top_layer in reversed(range(len(graph.layers))):
            while num_inserted < len(graph.layers[top_layer]):
                batch_size = min(
                    num_inserted // 8 + 1,
                    _SEARCH_BATCH_SIZE,
                    len(graph.layers[top_layer]) - num_inserted,
                )
                graph._insert(
                    np.arange(num_inserted, num_inserted + batch_size), top_layer, beam
                )
                num_inserted += batch_size
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` approximate nearest neighbours and their squared distances.

        Results are sorted by ascending distance and padded with ``NO_NODE``.
        """
        batches = np.split(
            queries, range(_SEARCH_BATCH_SIZE, len(queries), _SEARCH_BATCH_SIZE)
        )
        results = [
            self._explore(batch, self._descend(batch, 0), 0, beam) for batch in batches
        ]
        nodes, distances = zip(*results, strict=True)
        return np.concatenate(nodes), np.concatenate(distances)

    def _descend(self, queries: np.ndarray, to_layer: int) -> np.ndarray:
        """Find each query's entry point into ``to_layer`` by greedy search of the layers above."""
        entry_points = np.zeros(len(queries), np.int32)
        for layer in range(len(self.layers) - 1, to_layer, -1):
            entry_points = self._explore(queries, entry_points, layer, 1)[0][:, 0]
        return entry_points

    def _explore(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Beam search one layer, expanding each query's nearest pending node until none remain."""
        links = self.layers[layer]
        active = np.arange(len(queries))
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        distances = np.full(nodes.shape, np.inf)
        pending = np.zeros(nodes.shape, bool)
        nodes[:, 0], pending[:, 0] = entry_points, True
        distances[:, 0] = _squared_norms(self.vectors[entry_points] - queries)
        # NO_NODE indexes the extra column, so empty slots count as visited.
        visited = np.zeros((len(queries), len(links) + 1), bool)
        visited[:, NO_NODE] = visited[active, entry_points] = True
        while len(active := active[pending[active].any(axis=1)]):
            nearest = pending[active].argmax(axis=1)
            pending[active, nearest] = False
            candidates = links[nodes[active, nearest]]
            rows, slots = np.nonzero(~visited[active[:, None], candidates])
            query_ids = active[rows]
            new_nodes = candidates[rows, slots]
            visited[query_ids, new_nodes] = True
            new_distances = np.full(candidates.shape, np.inf)
            new_distances[rows, slots] = _squared_norms(
                self.vectors[new_nodes] - queries[query_ids]
            )
            improved = new_distances.min(axis=1) < distances[active, -1]
            changed = active[improved]
            candidates = candidates[improved]
            new_distances = new_distances[improved]
            order = np.hstack([distances[changed], new_distances]).argsort(
                kind="stable"
            )[:, :beam]
            for state, updates in (
                (nodes, candidates),
                (distances, new_distances),
                (pending, new_distances < np.inf),
            ):
                state[changed] = np.take_along_axis(
                    np.hstack([state[changed], updates]), order, axis=1
                )
        return nodes, distances

    def _insert(self, new_nodes: np.ndarray, top_layer: int, beam: int) -> None:
        entry_points = self._descend(self.vectors[new_nodes], top_layer)
        for layer in range(top_layer, -1, -1):
            links = self.layers[layer]
            candidates, _ = self._explore(
                self.vectors[new_nodes], entry_points, layer, max(beam, links.shape[1])
            )
            # Reserve half of the bottom layer's slots for links from later nodes.
            num_neighbours = self.layers[0].shape[1] // 2
            links[new_nodes, :num_neighbours] = self._choose(
                new_nodes, candidates, num_neighbours
            )
            self._link_back(links, new_nodes)
            entry_points = candidates[:, 0]

    def _link_back(self, links: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse links to the new nodes, pruning any adjacency lists that overflow."""
        rows, slots = np.nonzero(links[new_nodes] != NO_NODE)
        order = np.argsort(links[new_nodes[rows], slots], kind="stable")
        sources = new_nodes[rows][order]
        targets = links[new_nodes[rows], slots][order]
        # Process nodes with many incoming links over several batches to bound the array sizes.
        batch_ids = (
            positions_within_runs(np.diff(run_boundaries(targets))) // links.shape[1]
        )
        for batch_id in range(batch_ids.max() + 1):
            self._add_links(
                links, targets[batch_ids == batch_id], sources[batch_ids == batch_id]
            )

    def _add_links(
        self, links: np.ndarray, targets: np.ndarray, sources: np.ndarray
    ) -> None:
        boundaries = run_boundaries(targets)
        max_degree = links.shape[1]
        nodes = targets[boundaries[:-1]]
        counts = np.diff(boundaries)
        degrees = (links[nodes] != NO_NODE).sum(axis=1)
        rows = run_indices(counts)
        candidates = np.pad(
            links[nodes], ((0, 0), (0, counts.max())), constant_values=NO_NODE
        )
        candidates[rows, degrees[rows] + positions_within_runs(counts)] = sources
        links[nodes] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(degrees + counts > max_degree)
        for batch in np.array_split(
            overflow_rows, len(overflow_rows) // _SEARCH_BATCH_SIZE + 1
        ):
            links[nodes[batch]] = self._choose(
                nodes[batch], candidates[batch], max_degree
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, num_neighbours: int
    ) -> np.ndarray:
        """Select diverse neighbours, preferring those not occluded by a nearer selected one."""
        deltas = self.vectors[candidates] - self.vectors[nodes, None]
        distances = np.where(candidates == NO_NODE, np.inf, _squared_norms(deltas))
        order = distances.argsort(kind="stable")
        rows = np.arange(len(nodes))[:, None]
        deltas, distances, candidates = (
            x[rows, order] for x in (deltas, distances, candidates)
        )
        # Neighbour a occludes candidate b (is closer to b than the node is) if 2 a.b > a.a.
        occludes = 2 * (deltas @ deltas.transpose(0, 2, 1)) > distances[:, :, None]
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            selected = ~pruned[:, rank, None]
            pruned[:, rank + 1 :] |= occludes[:, rank, rank + 1 :] & selected
        return candidates[rows, pruned.argsort(kind="stable")[:, :num_neighbours]]


def _squared_norms(deltas: np.ndarray) -> np.ndarray:
    # Infinity marks an empty slot, so clamp overflowing norms to the largest finite float.
    return np.minimum(
        np.einsum("...d,...d->...", deltas, deltas), np.finfo(np.float64).max
    )
