"""A fitted forest's vote on a whole batch of rows at once.

MLlib's ``transform`` takes one row at a time, and in every tree totals and divides the class counts
of its leaf anew. Here each leaf's shares are worked out once. They are added up in MLlib's order,
so the probabilities are the same to the last bit, and ties fall the same way.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stowline.model.mllib import Node
from stowline.model.preprocessor import ENCODED_COLUMNS, SCALED_COLUMNS
from stowline.model.sieve import BinnedRows, BitmaskTree

# Rows find their leaves, and add up their votes, in chunks that stay in the processor's cache.
_CHUNK_ROWS = 10_000
_VOTE_BUFFER_BYTES = 2**18
_MIN_VOTE_ROWS = 16


class Tree(NamedTuple):
    """By node, ``leaves`` has a leaf's row in ``leaf_shares``."""

    sieve: BitmaskTree
    leaves: np.ndarray
    leaf_shares: np.ndarray


class _TreeLayout(NamedTuple):
    """Arrays by node. A node's two children are neighbours, and a leaf's feature is -1."""

    left: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    leaf_shares: np.ndarray


@dataclass(frozen=True)
class TreeEnsemble:
    """The trees, and for each number the ascending thresholds that they split it at."""

    trees: list[Tree]
    thresholds: list[np.ndarray]

    @classmethod
    def of(cls, trees: Iterable[Sequence[Node]], columns: np.ndarray) -> TreeEnsemble:
        """``columns`` gives, by feature, the encoded column that holds it."""
        layouts = [_flatten_tree(nodes) for nodes in trees]
        thresholds = [
            np.unique(
                np.concatenate(
                    [each.thresholds[each.features == n] for each in layouts]
                )
            )
            for n in range(len(SCALED_COLUMNS))
        ]
        return cls(
            [_build_tree(layout, thresholds, columns) for layout in layouts], thresholds
        )

    def probabilities(self) -> Column:
        """The array of class probabilities of an encoded row."""
        classes = self.trees[0].leaf_shares.shape[1]

        @arrow_udf("array<double>")
        def vote(*encoded: pa.Array) -> pa.Array:
            cells = self._cells(encoded)
            shares = np.zeros((len(cells), classes))
            for start in range(0, len(cells), _CHUNK_ROWS):
                self._fill(
                    shares[start : start + _CHUNK_ROWS],
                    cells[start : start + _CHUNK_ROWS],
                )
            offsets = pa.array(np.arange(len(shares) + 1) * classes, pa.int32())
            return pa.ListArray.from_arrays(offsets, shares.ravel())

        # So marked, the vote is not repeated in each filter that depends on it.
        return vote.asNondeterministic()(*ENCODED_COLUMNS)

    def _cells(self, encoded: Sequence[pa.Array]) -> np.ndarray:
        """By row, each number's bin and each text's position; 0, which is no text's, if unseen."""
        numbers = zip(self.thresholds, encoded, strict=False)
        bins = [cuts.searchsorted(values.to_numpy(False)) for cuts, values in numbers]
        positions = [values.fill_null(0) for values in encoded[len(bins) :]]
        return np.column_stack([*bins, *positions]).astype(np.uint32)

    def _fill(self, shares: np.ndarray, cells: np.ndarray) -> None:
        rows = BinnedRows.of(cells)
        reached = [tree.sieve.look_up(tree.leaves, rows) for tree in self.trees]
        step = max(_VOTE_BUFFER_BYTES // shares[0].nbytes, _MIN_VOTE_ROWS)
        for start in range(0, len(shares), step):
            votes = shares[start : start + step]
            for tree, leaves in zip(self.trees, reached, strict=True):
                votes += tree.leaf_shares.take(leaves[start : start + step], axis=0)
            votes[:] = _normalise_rows(votes)


def _flatten_tree(nodes: Sequence[Node]) -> _TreeLayout:
    """Lay a tree out level by level."""
    queue, links, counts = [nodes[0]], [], []
    for place, node in enumerate(queue):
        if node.split is None:
            links.append((place, -1, 0.0, 0.0))
            counts.append(node.class_counts)
        else:
            links.append((len(queue), *node.split, sum(node.class_counts)))
            queue += [nodes[node.left], nodes[node.right]]
    return _TreeLayout(
        *map(np.array, zip(*links, strict=True)), _normalise_rows(np.array(counts))
    )


def _build_tree(
    layout: _TreeLayout, thresholds: list[np.ndarray], columns: np.ndarray
) -> Tree:
    splits = layout.features >= 0
    features = layout.features.clip(0)
    routes = np.array([layout.left, columns[features], features, splits], np.uint32)
    for number, cuts in enumerate(thresholds):
        own = layout.features == number
        routes[2, own], routes[3, own] = cuts.searchsorted(
            layout.thresholds[own]
        ) + 1, len(cuts)
    return Tree(
        BitmaskTree.of(routes, layout.weights),
        np.cumsum(~splits) - 1,
        layout.leaf_shares,
    )


def _normalise_rows(counts: np.ndarray) -> np.ndarray:
    """Each row as shares of its total. Unlike ``sum``, ``cumsum`` adds from left to right."""
    totals = counts.cumsum(axis=1)[:, -1:]
    return counts / np.where(totals == 0, 1, totals)
