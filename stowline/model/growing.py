"""Random forest training that grows all trees together, with one Spark job per level.

MLlib's ``fit`` stores several kilobytes per training row and traverses the trees row by row. This
implementation needs about one byte per row per tree and aggregates whole blocks at once. It uses
the same thresholds, random sampling and arithmetic, so the trees are bit-for-bit identical.
"""

from __future__ import annotations

import hashlib
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stowline.model.draws import sample_feature_subsets
from stowline.model.histograms import (
    Frontier,
    BinningGrid,
    matrix_to_list_array,
    list_array_to_matrix,
    best_splits,
    build_binned_blocks,
)
from stowline.model.mllib import ForestClassifier, feature_sampling_order
from stowline.model.preprocessor import SCALED_COLUMNS


@dataclass(slots=True)
class _Node:
    """A tree node; a leaf if it has no ``children``.

    ``threshold`` is an index into the split thresholds of its ``feature``.
    """

    number: int
    depth: int
    counts: np.ndarray | None = None
    gain: float = 0.0
    feature: int = -1
    threshold: int = -1
    children: tuple[_Node, ...] = ()


_SelectedNodes = list[tuple[_Node, np.ndarray]]
_Splits = dict[tuple[int, int], tuple]


def grow_forests(
    classifier: ForestClassifier,
    encoded_df: DataFrame,
    grid: BinningGrid,
    depths: Sequence[int],
) -> list[DataFrame]:
    """Train one forest per depth limit and return its nodes in MLlib's saved model schema.

    The forests' upper levels mostly need identical passes, so the result of each pass is cached.
    """
    blocks = build_binned_blocks(
        classifier.with_draws(encoded_df), grid, encoded_df.count()
    ).persist()
    cache = {}

    def find_splits(frontiers: dict[int, Frontier]) -> _Splits:
        key = hashlib.sha256(pickle.dumps(frontiers)).digest()
        if key not in cache:
            cache[key] = _index_splits_by_node(best_splits(blocks, grid, frontiers))
        return cache[key]

    try:
        forests = [
            _grow_forest(classifier, grid, depth, find_splits) for depth in depths
        ]
    finally:
        blocks.unpersist()
    return [encoded_df.sparkSession.createDataFrame(nodes) for nodes in forests]


def _grow_forest(
    classifier: ForestClassifier,
    grid: BinningGrid,
    max_depth: int,
    find_splits: Callable[[dict[int, Frontier]], _Splits],
) -> pa.Table:
    trees = [[_Node(0, 0)] for _ in range(classifier.getNumTrees())]
    node_stack = [(tree, nodes[0]) for tree, nodes in enumerate(trees)]
    subsets = sample_feature_subsets(len(grid.sizes), classifier.getSeed())
    while node_stack:
        selected = _select_nodes_for_pass(
            node_stack, subsets, grid, classifier.getMaxMemoryInMB() * 2**20
        )
        splits = find_splits(
            {tree: _frontier(trees[tree], selected[tree], grid) for tree in selected}
        )
        for tree in feature_sampling_order(selected):
            for position, (node, _) in enumerate(selected[tree]):
                splittable = _split_node(
                    node, splits[tree, position], trees[tree], max_depth
                )
                node_stack += [(tree, child) for child in splittable]
    for nodes in trees:
        _prune(nodes, grid)
    tree_tables = (
        _to_mllib_tree_table(tree, nodes[0], grid) for tree, nodes in enumerate(trees)
    )
    return pa.concat_tables(tree_tables).combine_chunks()


def _select_nodes_for_pass(
    node_stack: list[tuple[int, _Node]],
    subsets: Iterator[np.ndarray],
    grid: BinningGrid,
    room: int,
) -> dict[int, _SelectedNodes]:
    """Pop nodes while their histograms fit in ``room`` bytes, and sample their feature subsets."""
    selected = defaultdict(list)
    histogram_bytes = (grid.sizes + 1) * grid.weights.nbytes
    while node_stack:
        features = next(subsets)
        room -= histogram_bytes[features].sum()
        if room < 0 and selected:
            break
        tree, node = node_stack.pop()
        selected[tree].append((node, features))
    return selected


def _frontier(
    nodes: list[_Node], selected: _SelectedNodes, grid: BinningGrid
) -> Frontier:
    def encode_route(node: _Node) -> tuple[int, int, int, int]:
        if not node.children:
            return node.number, 0, 0, 0
        is_numeric = node.feature < len(SCALED_COLUMNS)
        right_range = (
            (node.threshold + 1, grid.sizes[node.feature])
            if is_numeric
            else (node.feature, 1)
        )
        return node.children[0].number, grid.columns[node.feature], *right_range

    return Frontier(
        np.array([encode_route(node) for node in nodes], np.uint32).T.copy(),
        np.array([node.counts.sum() if node.children else 0 for node in nodes]),
        np.array([node.number for node, _ in selected]),
        np.array([features for _, features in selected]),
    )


def _index_splits_by_node(splits: pa.Table) -> _Splits:
    trees, positions, *split_columns = (
        splits[name].to_pylist()
        for name in ("tree", "place", "gain", "feature", "threshold")
    )
    split_columns += [
        list_array_to_matrix(splits[name].combine_chunks())
        for name in ("counts", "right_counts")
    ]
    return dict(
        zip(
            zip(trees, positions, strict=True),
            zip(*split_columns, strict=True),
            strict=True,
        )
    )


def _split_node(
    node: _Node, best_split: tuple, nodes: list[_Node], max_depth: int
) -> list[_Node]:
    """Split a node if the gain is positive, and return the children that can be split further."""
    node.gain, node.feature, node.threshold, node.counts, right_counts = best_split
    if node.gain <= 0 or node.depth == max_depth:
        return []
    child_counts = enumerate(
        (node.counts - right_counts, right_counts), start=len(nodes)
    )
    node.children = tuple(
        _Node(number, node.depth + 1, counts) for number, counts in child_counts
    )
    nodes += node.children
    return [
        c
        for c in node.children
        if c.depth < max_depth and np.count_nonzero(c.counts) > 1
    ]


def _prune(nodes: list[_Node], grid: BinningGrid) -> None:
    """Merge sibling leaves that predict the same class, working bottom-up."""
    for node in reversed(nodes):
        if node.children and not any(child.children for child in node.children):
            left_class, right_class = (
                (child.counts * grid.weights).argmax() for child in node.children
            )
            if left_class == right_class:
                node.children = ()


def _depth_first(node: _Node) -> Iterator[_Node]:
    yield node
    for child in node.children:
        yield from _depth_first(child)


def _to_mllib_tree_table(tree: int, root: _Node, grid: BinningGrid) -> pa.Table:
    """Convert a tree to MLlib's saved model schema, using -1 for missing values."""
    nodes = list(_depth_first(root))
    ids = {node.number: position for position, node in enumerate(nodes)}
    counts = np.array([node.counts for node in nodes])
    child_ids = [
        [ids[child.number] for child in node.children] or [-1, -1] for node in nodes
    ]
    left, right = np.array(child_ids, np.int32).T
    gains = np.array([node.gain for node in nodes])
    thresholds = [
        [grid.thresholds[n.feature][n.threshold]] if n.children else [] for n in nodes
    ]
    split = {
        "featureIndex": np.where(left < 0, -1, [node.feature for node in nodes]).astype(
            np.int32
        ),
        "leftCategoriesOrThreshold": pa.array(thresholds, pa.list_(pa.float64())),
        "numCategories": np.full_like(left, -1),
    }
    fields = {
        "id": np.arange(len(nodes), dtype=np.int32),
        "prediction": (counts * grid.weights).argmax(axis=1).astype(float),
        "impurity": np.where(gains < 0, -1, grid.gini(counts)[1]),
        "impurityStats": matrix_to_list_array(counts * grid.weights),
        "rawCount": counts.sum(axis=1),
        "gain": np.where(left < 0, -1, gains),
        "leftChild": left,
        "rightChild": right,
        "split": pa.record_batch(split).to_struct_array(),
    }
    node_data = pa.record_batch(fields).to_struct_array()
    return pa.table({"treeID": np.full_like(left, tree), "nodeData": node_data})
