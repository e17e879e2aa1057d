"""Bitmask-based decision tree traversal that finds the leaf for most rows in a single step.

Each *exit node*, a node just below the tree's most visited splits, is assigned one bit. A column's
value clears the bits of the exit nodes on the untaken branch of every split on that column, so the
one bit left set identifies a row's exit node. Only rows whose exit node is not a leaf continue with
level-by-level traversal.

A tree is encoded as ``routes``, four arrays indexed by node: left child, split column, lower bound
and span. A row takes the right child (left child + 1) if its value is within that range.
Leaves have a span of 0.
"""

from __future__ import annotations

import heapq
from itertools import batched
from typing import NamedTuple

import numpy as np

from stowline.model.preprocessor import ENCODED_COLUMNS

_MAX_EXIT_NODES = 64


class BinnedRows(NamedTuple):
    """Numeric bin indices and categorical feature indices for a batch of rows.

    ``couples`` dictionary-encodes each pair of columns as its distinct value combinations and each
    row's index into them, so that one lookup per row covers both columns.
    """

    values: np.ndarray
    couples: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, values: np.ndarray) -> BinnedRows:
        packed_keys = (
            first.astype(int) * 2**32 + second for first, second in batched(values.T, 2)
        )
        factorized = (np.unique(key, return_inverse=True) for key in packed_keys)
        column_pairs = [
            (*np.divmod(distinct, 2**32), inverse) for distinct, inverse in factorized
        ]
        return cls(np.ascontiguousarray(values, np.uint32), column_pairs)

    def take(self, indices: np.ndarray) -> BinnedRows:
        column_pairs = [
            (firsts, seconds, inverse.take(indices))
            for firsts, seconds, inverse in self.couples
        ]
        return BinnedRows(self.values.take(indices, axis=0), column_pairs)


class BitmaskTree(NamedTuple):
    """A tree and its exit nodes (``landings``), the first ``unfinished`` of which are internal nodes.

    For each column, ``runs`` holds a run-length encoded table from value to reachable exit node mask.
    """

    routes: np.ndarray
    landings: np.ndarray
    unfinished: int
    runs: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, routes: np.ndarray, node_weights: np.ndarray) -> BitmaskTree:
        """Build the bitmasks. ``node_weights``, the expected rows per node, affects only performance."""
        left, columns, lows, spans = routes.astype(int)
        hot_splits, internal_exits, leaves = _select_hot_splits(
            left.tolist(), spans.tolist(), node_weights.tolist()
        )
        node_masks = {
            node: 1 << bit for bit, node in enumerate(internal_exits + leaves)
        }
        for node in reversed(hot_splits):
            node_masks[node] = node_masks[left[node]] | node_masks[left[node] + 1]
        subtree_masks = np.zeros(len(left), np.min_scalar_type(node_masks[0]))
        subtree_masks[list(node_masks)] = np.array(
            list(node_masks.values()), subtree_masks.dtype
        )

        def encode_runs(column_splits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            low = lows[column_splits]
            high = lows[column_splits] + spans[column_splits]
            edges = np.array(sorted({0, *low.tolist(), *high.tolist()}))
            untaken_children = left[column_splits] + (
                (edges[:, None] < low) | (edges[:, None] >= high)
            )
            unreachable = np.bitwise_or.reduce(subtree_masks[untaken_children], axis=1)
            return subtree_masks[0] & ~unreachable, np.append(edges[1:] - edges[:-1], 1)

        splits = np.array(hot_splits, int)
        runs = [
            encode_runs(splits[columns[splits] == i])
            for i in range(len(ENCODED_COLUMNS))
        ]
        return cls(routes, np.array(internal_exits + leaves), len(internal_exits), runs)

    def look_up(self, node_values: np.ndarray, rows: BinnedRows) -> np.ndarray:
        """Return the ``node_values`` entry for each row's leaf."""
        left, columns, lows, spans = self.routes
        exit_indices = np.bitwise_count(self._bits(rows) - 1)
        result = node_values.take(self.landings).take(exit_indices)
        active_rows = np.flatnonzero(exit_indices < self.unfinished)
        nodes = self.landings.take(exit_indices.take(active_rows))
        while len(active_rows):
            values = rows.values.take(
                active_rows * rows.values.shape[1] + columns.take(nodes)
            )
            # The values are unsigned, so those below the range wrap around and fail the span check.
            nodes = (
                left.take(nodes) + (values - lows.take(nodes) < spans.take(nodes))
            ).astype(int)
            result[active_rows] = node_values.take(nodes)
            still_active = np.flatnonzero(spans.take(nodes) > 0)
            active_rows = active_rows.take(still_active)
            nodes = nodes.take(still_active)
        return result

    def _bits(self, rows: BinnedRows) -> np.ndarray:
        mask_tables = batched(
            (masks.repeat(lengths) for masks, lengths in self.runs), 2
        )
        # A column's last run is unbounded, so out-of-range values are clipped to it.
        bits, *other_masks = (
            (first.take(firsts, mode="clip") & second.take(seconds, mode="clip")).take(
                inverse
            )
            for (first, second), (firsts, seconds, inverse) in zip(
                mask_tables, rows.couples, strict=True
            )
        )
        for mask in other_masks:
            bits &= mask
        return bits


def _select_hot_splits(
    left: list[int], spans: list[int], node_weights: list[float]
) -> tuple[list[int], ...]:
    """Return the most visited splits (parents first), the internal exit nodes and the leaf exit nodes."""
    hot_splits = []
    frontier = []
    leaves = []
    new_nodes = [0]
    while True:
        for node in new_nodes:
            if spans[node]:
                heapq.heappush(frontier, (-node_weights[node], node))
            else:
                leaves.append(node)
        if not frontier or len(frontier) + len(leaves) == _MAX_EXIT_NODES:
            return hot_splits, [node for _, node in frontier], leaves
        _, node = heapq.heappop(frontier)
        hot_splits.append(node)
        new_nodes = [left[node], left[node] + 1]
