"""Find the best split for many nodes across many trees in one pass over the training rows.

Each partition builds class histograms over every node's candidate thresholds. The histograms are
shuffled by tree, summed and evaluated. Their size scales with the trees, not with the row count.

Rows with the same class and categorical values follow the same path until a tree splits on a
numeric feature. They are routed as one group, and only groups that reach such a split are routed
cell by cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stowline.model.preprocessor import INDEX_COLUMNS, SCALED_COLUMNS
from stowline.model.sieve import BinnedRows, BitmaskTree

# Each tree reads only a subset of a block's cells, which fits in the CPU cache at this size.
_BLOCK_CELLS = 80_000
_SUMS_PER_CELL = 4
_ROWS_PER_TASK = 250_000
# A tree samples each row once on average, so the shuffled partial sums easily fit in 16 bits.
_ROWS_PER_SUM = 4096
_SPLIT_SCHEMA = (
    "tree long, place long, gain double, feature long, threshold long, "
    "counts array<long>, right_counts array<long>"
)


@dataclass(frozen=True)
class BinningGrid:
    """Per-feature ``thresholds`` and encoded ``columns``, and per-class ``weights``.

    A *cell* is a binned row: its class, its categorical indices, and its numeric bin indices.
    A *kind* is a group of cells that differ only in their numeric bins.
    """

    thresholds: list[np.ndarray]
    columns: np.ndarray
    weights: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.array([len(thresholds) for thresholds in self.thresholds])

    def gini(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the total weight and Gini impurity of each row of class counts."""
        weighted = counts * self.weights
        total = weighted.sum(axis=1)
        impurity = (total > 0).astype(float)
        for proportions in weighted.T / np.where(total > 0, total, 1):
            impurity -= proportions * proportions
        return total, impurity


class Frontier(NamedTuple):
    """A partially grown tree, with the ``nodes`` to split and their candidate ``features``.

    ``routes`` and ``traffic`` are indexed by node, in the format ``BitmaskTree`` expects.
    """

    routes: np.ndarray
    traffic: np.ndarray
    nodes: np.ndarray
    features: np.ndarray


class _CellBlock(NamedTuple):
    """Data about a block's cells, precomputed once per pass and shared by all trees.

    ``kinds`` holds each kind's class and categorical indices, ``starts`` and ``lengths`` give its
    range of cells, and ``leaders`` holds its first cell. For each numeric feature, ``exceeding``
    has a bit set if the cell exceeds any threshold, and ``offsets`` holds the cell's histogram
    offset from the feature's first slot.
    """

    rows: BinnedRows
    leaders: BinnedRows
    kinds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    kind_of: np.ndarray
    exceeding: np.ndarray
    offsets: np.ndarray
    draws: np.ndarray

    def cells_of(self, kinds: np.ndarray) -> np.ndarray:
        lengths = self.lengths.take(kinds)
        offsets = (self.starts.take(kinds) - lengths.cumsum() + lengths).repeat(lengths)
        return offsets + np.arange(len(offsets))


def build_binned_blocks(
    bagged_df: DataFrame, grid: BinningGrid, row_count: int
) -> DataFrame:
    """Bin rows into blocks of ``cells``, with each cell's per-tree bootstrap counts in ``draws``.

    No split can separate rows in the same cell, so they are merged and their counts summed.
    Partitions of ``bagged_df`` must be bounded in size: each task buffers its output until it has
    read all its input, because a worker's socket can deadlock if it is full in both directions.
    """
    parallelism = bagged_df.sparkSession.sparkContext.defaultParallelism
    return (
        bagged_df.withColumn("draws", bagged_df["draws"].cast("array<tinyint>"))
        .mapInArrow(partial(_bin_rows, grid=grid), "cell binary, draws binary")
        .repartition(
            parallelism * math.ceil(row_count / (parallelism * _ROWS_PER_TASK)), "cell"
        )
        .sortWithinPartitions("cell")
        .mapInArrow(
            _merge_into_blocks,
            "size long, cells binary, draws binary, draw_type string",
        )
    )


def best_splits(
    blocks: DataFrame, grid: BinningGrid, frontiers: Mapping[int, Frontier]
) -> pa.Table:
    """Return the split with the highest ``gain`` for each ``tree`` and frontier index (``place``).

    The gain is negative if no threshold separates the node's rows.
    """

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_blocks = [
            _unpack_block(block, grid)
            for batch in batches
            for block in batch.to_pylist()
        ]
        for tree, frontier in frontiers.items() if cell_blocks else ():
            histogram = _Histogram(grid, frontier)
            for block in cell_blocks:
                histogram.add(block, block.draws[tree])
            nonzero = np.flatnonzero(histogram.counts > 0)
            counts = histogram.counts[nonzero].astype(int)
            columns = {
                "slots": matrix_to_list_array(nonzero[None]),
                "counts": matrix_to_list_array(counts[None]),
            }
            yield pa.record_batch({"tree": [tree], **columns})

    def select_splits(histograms: pa.Table) -> pa.Table:
        tree = histograms["tree"][0].as_py()
        slots, counts = (
            histograms[name].combine_chunks().flatten() for name in ("slots", "counts")
        )
        splits = _find_best_splits(
            slots.to_numpy(), counts.to_numpy(), grid, frontiers[tree]
        )
        return pa.table({"tree": np.full(len(frontiers[tree].nodes), tree), **splits})

    return (
        blocks.mapInArrow(
            build_histograms, "tree long, slots array<long>, counts array<long>"
        )
        .repartition(blocks.sparkSession.sparkContext.defaultParallelism, "tree")
        .groupBy("tree")
        .applyInArrow(select_splits, _SPLIT_SCHEMA)
        .toArrow()
    )


def _bin_rows(
    batches: Iterator[pa.RecordBatch], grid: BinningGrid
) -> Iterator[pa.RecordBatch]:
    binned_batches = []
    for batch in batches:
        cells, draws = _merge_duplicate_cells(
            _cells(batch, grid), list_array_to_matrix(batch["draws"]), _ROWS_PER_SUM
        )
        binned_batches.append(
            {"cell": _pack_rows(cells), "draws": _pack_rows(np.uint16(draws))}
        )
    yield from map(pa.record_batch, binned_batches)


def _merge_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks, chunks = [], []
    for batch in batches:
        unpacked = _rows(batch["cell"], np.uint32), _rows(batch["draws"], np.uint16)
        cells, draws = _merge_duplicate_cells(*unpacked, len(batch))
        chunks.append((cells, draws.astype(np.min_scalar_type(draws.max()))))
        if sum(len(cells) for cells, _ in chunks) >= _BLOCK_CELLS:
            blocks.append(_block(chunks))
            chunks = []
    yield from blocks
    if chunks:
        yield _block(chunks)


def _cells(batch: pa.RecordBatch, grid: BinningGrid) -> np.ndarray:
    numeric_features = zip(grid.thresholds, SCALED_COLUMNS, strict=False)
    bins = [
        thresholds.searchsorted(batch[name].to_numpy())
        for thresholds, name in numeric_features
    ]
    # A category with no one-hot feature gets the index after the last feature.
    category_indices = [
        batch[name].fill_null(len(grid.sizes)) for name in INDEX_COLUMNS.values()
    ]
    return np.column_stack([batch["label_index"], *category_indices, *bins]).astype(
        np.uint32
    )


def _merge_duplicate_cells(
    cells: np.ndarray, draws: np.ndarray, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the bootstrap counts of duplicate cells, merging at most ``max_rows`` rows per sum."""
    order = np.lexsort(cells.T[::-1])
    cells = cells[order]
    is_start = np.r_[True, (cells[1:] != cells[:-1]).any(axis=1)]
    is_start[::max_rows] = True
    starts = np.flatnonzero(is_start)
    return cells[starts], np.add.reduceat(draws[order], starts, dtype=np.uint32)


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to one binary value."""
    buffer = pa.py_buffer(matrix.tobytes())
    row_type = pa.binary(matrix[0].nbytes)
    return pa.Array.from_buffers(row_type, len(matrix), [None, buffer]).cast(
        pa.binary()
    )


def _rows(packed: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy(False)), kind).reshape(
        len(packed), -1
    )


def _block(pieces: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    cells, draws = map(np.concatenate, zip(*pieces, strict=True))
    block = {"size": len(cells), "cells": cells.tobytes(), "draws": draws.T.tobytes()}
    return pa.RecordBatch.from_pylist([{**block, "draw_type": draws.dtype.str}])


def _unpack_block(block: dict, grid: BinningGrid) -> _CellBlock:
    cells = np.frombuffer(block["cells"], np.uint32).reshape(block["size"], -1)
    kinds, bins = np.split(cells.T.astype(np.int32, order="C"), [-len(SCALED_COLUMNS)])
    is_start = np.r_[True, (kinds[:, 1:] != kinds[:, :-1]).any(axis=0)]
    rows = BinnedRows.of(np.vstack([bins, kinds[1:]]).T)
    starts = np.flatnonzero(is_start)
    return _CellBlock(
        rows,
        BinnedRows.of(rows.values[starts]),
        kinds[:, is_start].astype(int),
        starts,
        np.diff(starts, append=len(cells)),
        is_start.cumsum() - 1,
        np.packbits(bins > 0, axis=0, bitorder="little")[0],
        (bins - 1) * len(grid.weights) + kinds[0],
        np.frombuffer(block["draws"], block["draw_type"]).reshape(-1, block["size"]),
    )


def _slot_ranges(
    grid: BinningGrid, frontier: Frontier
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end histogram slots for each node's candidate features.

    Each threshold has one slot, and a row is counted at the highest threshold it exceeds. The
    leading slots hold the node totals.
    """
    sizes = grid.sizes[frontier.features]
    ends = len(sizes) + sizes.cumsum().reshape(sizes.shape)
    return ends - sizes, ends


class _Histogram:
    """Counts of one tree's bootstrap sample by slot and class."""

    def __init__(self, grid: BinningGrid, frontier: Frontier):
        starts, ends = _slot_ranges(grid, frontier)
        self._count = len(starts)
        self._classes = len(grid.weights)
        self._frontier = frontier
        left, columns, lows, spans = frontier.routes
        self._on_number = (spans > 0) & (columns < len(SCALED_COLUMNS))
        categorical_routes = np.array([left, columns, lows, spans * ~self._on_number])
        self._text_sieve = BitmaskTree.of(categorical_routes, frontier.traffic)
        # Nodes outside the frontier share a sentinel index, which has no slots.
        self._place_of = np.full(frontier.routes.shape[1], self._count)
        self._place_of[frontier.nodes] = np.arange(self._count)
        self._start_of = np.zeros((self._count + 1, len(grid.sizes) + 1), np.uint32)
        np.put_along_axis(
            self._start_of[:-1], frontier.features, starts * (ends > starts), axis=1
        )
        self._firsts = (
            self._start_of.T[: len(SCALED_COLUMNS)].astype(int, "C") * self._classes
        )
        self._asking = np.packbits(self._firsts > 0, axis=0, bitorder="little")[0]
        self.counts = np.zeros(ends[-1, -1] * self._classes)

    def add(self, block: _CellBlock, draws: np.ndarray) -> None:
        node_ids = self._text_sieve.look_up(
            np.arange(len(self._place_of)), block.leaders
        )
        self._add_whole(block, self._place_of.take(node_ids), draws)
        numeric_split_cells = block.cells_of(
            np.flatnonzero(self._on_number.take(node_ids))
        )
        sampled_cells = numeric_split_cells.take(
            np.flatnonzero(draws.take(numeric_split_cells) > 0)
        )
        if len(sampled_cells):
            self._add_singly(
                block, sampled_cells, draws.take(sampled_cells).astype(float)
            )

    @cached_property
    def _sieve(self) -> BitmaskTree:
        return BitmaskTree.of(self._frontier.routes, self._frontier.traffic)

    def _add_whole(
        self, block: _CellBlock, frontier_indices: np.ndarray, draws: np.ndarray
    ) -> None:
        """Count kinds whose cells all reach the same node, given one frontier index per kind."""
        totals = np.add.reduceat(draws, block.starts, dtype=int).astype(float)
        self._add_kinds(
            block, np.arange(len(frontier_indices)), frontier_indices, totals
        )
        for bases, offsets in zip(
            self._firsts.take(frontier_indices, axis=1), block.offsets, strict=True
        ):
            if len(active_kinds := np.flatnonzero(bases)):
                cells = block.cells_of(active_kinds)
                cell_offsets = offsets.take(cells)
                slots = (
                    bases.take(active_kinds).repeat(block.lengths.take(active_kinds))
                    + cell_offsets
                )
                np.add.at(
                    self.counts,
                    slots,
                    (draws.take(cells) * (cell_offsets >= 0)).astype(float),
                )

    def _add_singly(
        self, block: _CellBlock, cells: np.ndarray, sample_counts: np.ndarray
    ) -> None:
        frontier_indices = self._sieve.look_up(self._place_of, block.rows.take(cells))
        self._add_kinds(
            block, block.kind_of.take(cells), frontier_indices, sample_counts
        )
        # Count a numeric feature only at nodes where it is a split candidate.
        feature_mask = self._asking.take(frontier_indices) & block.exceeding.take(cells)
        for feature, (bases, offsets) in enumerate(
            zip(self._firsts, block.offsets, strict=True)
        ):
            if bases.any():
                rows = np.flatnonzero(feature_mask & (1 << feature) > 0)
                slots = bases.take(frontier_indices.take(rows)) + offsets.take(
                    cells.take(rows)
                )
                np.add.at(self.counts, slots, sample_counts.take(rows))

    def _add_kinds(
        self,
        block: _CellBlock,
        kinds: np.ndarray,
        frontier_indices: np.ndarray,
        sample_counts: np.ndarray,
    ) -> None:
        """Update node totals and one-hot feature counts, pre-aggregating if there are few kinds."""
        stride = self._count + 1
        if block.kinds.shape[1] * stride <= _SUMS_PER_CELL * len(frontier_indices):
            sums = np.bincount(kinds * stride + frontier_indices, sample_counts)
            nonzero = np.flatnonzero(sums > 0)
            (kinds, frontier_indices), sample_counts = np.divmod(
                nonzero, stride
            ), sums.take(nonzero)
        active = np.flatnonzero((frontier_indices < self._count) & (sample_counts > 0))
        frontier_indices = frontier_indices.take(active)
        sample_counts = sample_counts.take(active)
        labels, *category_indices = block.kinds.take(kinds.take(active), axis=1)
        np.add.at(self.counts, frontier_indices * self._classes + labels, sample_counts)
        for values in category_indices:
            slots = self._start_of.take(
                frontier_indices * self._start_of.shape[1] + values
            ).astype(int)
            np.add.at(
                self.counts, slots * self._classes + labels, sample_counts * (slots > 0)
            )


def _find_best_splits(
    slots: np.ndarray, partial_counts: np.ndarray, grid: BinningGrid, frontier: Frontier
) -> dict:
    """Sum the partition histograms and pick each node's highest-gain split, the first on ties."""
    starts, ends = _slot_ranges(grid, frontier)
    num_nodes = len(starts)
    num_classes = len(grid.weights)
    sizes = (ends - starts).ravel()
    counts = (
        np.bincount(slots, partial_counts, ends[-1, -1] * num_classes)
        .astype(int)
        .reshape(-1, num_classes)
    )
    cumulative = counts.cumsum(axis=0)
    range_indices = np.repeat(np.arange(sizes.size), sizes)
    frontier_indices = range_indices // starts.shape[1]
    right_counts = (
        cumulative[ends.take(range_indices) - 1] - cumulative[num_nodes - 1 : -1]
    )

    left_weight, left_impurity = grid.gini(counts[frontier_indices] - right_counts)
    right_weight, right_impurity = grid.gini(right_counts)
    weight, impurity = (
        stat[frontier_indices] for stat in grid.gini(counts[:num_nodes])
    )
    weight[weight == 0] = 1
    gains = (
        impurity
        - left_weight / weight * left_impurity
        - right_weight / weight * right_impurity
    )
    gains[(left_weight == 0) | (right_weight == 0)] = -1

    order = np.lexsort((-gains, frontier_indices))
    splittable, first_indices = np.unique(frontier_indices[order], return_index=True)

    def take_best(values: np.ndarray) -> np.ndarray:
        result = np.full((num_nodes, *values.shape[1:]), -1, values.dtype)
        result[splittable] = values[order[first_indices]]
        return result

    return {
        "place": np.arange(num_nodes),
        "gain": take_best(gains),
        "feature": take_best(frontier.features.take(range_indices).astype(int)),
        "threshold": take_best(
            np.arange(num_nodes, len(counts)) - starts.take(range_indices)
        ),
        "counts": matrix_to_list_array(counts[:num_nodes]),
        "right_counts": matrix_to_list_array(take_best(right_counts)),
    }


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = pa.array(np.arange(len(matrix) + 1) * matrix.shape[1], pa.int32())
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
