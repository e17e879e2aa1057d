"""Test that bitmask leaf lookup, usually a single step, matches node-by-node tree traversal."""

import numpy as np
import pytest

from stowline.model import histograms
from stowline.model.histograms import Frontier, BinningGrid
from stowline.model.sieve import BinnedRows, BitmaskTree

BINS, CLASSES = 32, 3
# Four numeric features, then five one-hot features for each of the two categorical columns.
COLUMNS = np.array([0, 1, 2, 3] + [4] * 5 + [5] * 5)


def make_random_tree(rng, num_splits):
    """Return the routing table and leaf IDs of a random unbalanced tree."""
    routes, leaves = [(0, 0, 0, 0)], [0]
    for feature in rng.integers(len(COLUMNS), size=num_splits):
        node = leaves.pop(rng.integers(len(leaves)))
        left = len(routes)
        right_range = (rng.integers(1, BINS), BINS - 1) if feature < 4 else (feature, 1)
        routes[node] = (left, COLUMNS[feature], *right_range)
        routes += [(left, 0, 0, 0), (left + 1, 0, 0, 0)]
        leaves += [left, left + 1]
    return np.array(routes, np.uint32).T, leaves


def make_random_rows(rng):
    """Return rows of numeric bins and one-hot indices, including categories with no indicator."""
    one_hot_indices = [
        rng.choice([*np.flatnonzero(COLUMNS == n), 14], 5000) for n in (4, 5)
    ]
    return np.column_stack(
        [*rng.integers(BINS, size=(4, 5000)), *one_hot_indices]
    ).astype(np.uint32)


def traverse_tree(routes, row):
    node = 0
    while routes[3, node]:
        left, column, low, span = routes[:, node].tolist()
        node = left + (low <= row[column] < low + span)
    return node


@pytest.mark.parametrize("splits", [0, 7, 8, 31, 63, 64, 1000])
def test_leaf_lookup_matches_tree_traversal(splits):
    rng = np.random.default_rng(splits)
    (routes, _), rows = make_random_tree(rng, splits), make_random_rows(rng)
    nodes = np.arange(routes.shape[1])
    tree = BitmaskTree.of(routes, rng.permutation(nodes))
    assert tree.look_up(nodes, BinnedRows.of(rows)).tolist() == [
        traverse_tree(routes, r) for r in rows
    ]
    assert (tree.unfinished == 0) == (splits < 64)


@pytest.mark.parametrize("by_kind", [False, True])
def test_wide_tree_histogram_matches_reference_counts(by_kind):
    rng = np.random.default_rng(1)
    (routes, leaves), rows = make_random_tree(rng, 200), make_random_rows(rng)
    labels, sample_counts = rng.integers(CLASSES, size=(2, len(rows)), dtype=np.uint8)
    grid = BinningGrid(
        [np.arange(BINS - 1)] * 4 + [np.array([0.5])] * 10, COLUMNS, np.ones(CLASSES)
    )
    nodes = rng.permutation(leaves)[:150].tolist()
    features = np.array([rng.permutation(len(COLUMNS))[:4] for _ in nodes])
    frontier = Frontier(routes, np.ones(routes.shape[1]), np.array(nodes), features)

    starts, ends = histograms._slot_ranges(grid, frontier)
    expected = np.zeros((ends.max(), CLASSES))
    for row, label, count in zip(rows.tolist(), labels, sample_counts, strict=True):
        if (node := traverse_tree(routes, row)) in nodes:
            node_index = nodes.index(node)
            expected[node_index, label] += count
            for feature, start in zip(
                features[node_index], starts[node_index], strict=True
            ):
                if bin_index := (
                    row[feature] if feature < 4 else row[COLUMNS[feature]] == feature
                ):
                    expected[start + bin_index - 1, label] += count

    cells = np.column_stack([labels, rows[:, 4:], rows[:, :4]])
    order = np.lexsort(cells.T[::-1]) if by_kind else np.arange(len(cells))
    cells = cells[order].tobytes()
    sample_counts = sample_counts[order]
    packed_block = {
        "size": len(rows),
        "cells": cells,
        "draws": sample_counts.tobytes(),
        "draw_type": "u1",
    }
    histogram = histograms._Histogram(grid, frontier)
    histogram.add(histograms._unpack_block(packed_block, grid), sample_counts)
    assert histogram.counts.tolist() == expected.ravel().tolist()


def test_only_cells_below_numeric_split_are_looked_up_individually(monkeypatch):
    rows = make_random_rows(np.random.default_rng(2))
    cells = np.column_stack([np.zeros_like(rows[:, 0]), rows[:, 4:], rows[:, :4]])
    cells = cells[np.lexsort(cells.T[::-1])].tobytes()
    sample_counts = np.ones(len(rows), np.uint8)
    packed_block = {
        "size": len(rows),
        "cells": cells,
        "draws": sample_counts.tobytes(),
        "draw_type": "u1",
    }
    grid = BinningGrid(
        [np.arange(BINS - 1)] * 4 + [np.array([0.5])] * 10, COLUMNS, np.ones(CLASSES)
    )
    # The root splits on one category, whose rows are then split on a numeric feature.
    nodes = [
        (1, 4, 4, 1),
        (1, 0, 0, 0),
        (3, 0, 16, BINS - 1),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
    ]
    routes = np.array(nodes, np.uint32).T
    leaves = [1, 3, 4]
    frontier = Frontier(
        routes, np.ones(len(nodes)), np.array(leaves), np.array([[0, 9]] * 3)
    )
    lookup_sizes = []
    original_look_up = BitmaskTree.look_up

    def spy_look_up(tree, node_values, binned_rows):
        lookup_sizes.append(len(binned_rows.values))
        return original_look_up(tree, node_values, binned_rows)

    monkeypatch.setattr(BitmaskTree, "look_up", spy_look_up)
    histogram = histograms._Histogram(grid, frontier)
    histogram.add(histograms._unpack_block(packed_block, grid), sample_counts)
    expected_leaves = [traverse_tree(routes, row) for row in rows]
    assert histogram.counts[::CLASSES][:3].tolist() == [
        expected_leaves.count(leaf) for leaf in leaves
    ]
    assert lookup_sizes == [
        len(np.unique(rows[:, 4:], axis=0)),
        len(rows) - expected_leaves.count(1),
    ]
