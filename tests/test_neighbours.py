"""Tests for nearest-neighbour search against brute-force distances between dense vectors."""

from collections import Counter

import numpy as np
import pytest

from stowline.model import neighbours as neighbour_join
from stowline.model.neighbours import nearest_neighbours
from stowline.model.preprocessor import SCALED_COLUMNS
from stowline.operators.sizing import local_frame
from stowline.plans import neighbours
from stowline.plans.common_sql import VIEWS
from stowline.plans.features import stratified_split
from stowline.plans.features_sql import CANDIDATE_VECTORS, TRAINING_VECTORS
from tests.support import DAY, explain_plan, fetch_sql_rows, write_tables

TOLERANCE = 1e-9
ENCODED_SCHEMA = ", ".join(
    [
        "product_id long, warehouse_id long",
        *(f"{name} double" for name in SCALED_COLUMNS),
        "category_index int, accepted_index int, width int",
    ]
)


def compute_distances(
    queries: list[tuple], points: list[tuple]
) -> dict[tuple, np.ndarray]:
    """Map each query's (product_id, warehouse_id) to its Euclidean distance to every point."""

    def to_dense(row: tuple) -> np.ndarray:
        return np.array(
            [*row[2:6], *(position in row[6:8] for position in range(4, row[8]))]
        )

    matrix = np.array([to_dense(point) for point in points])
    return {
        query[:2]: np.linalg.norm(matrix - to_dense(query), axis=1) for query in queries
    }


def validate_and_compute_recall(
    results: list[tuple], queries: list[tuple], points: list[tuple]
) -> float:
    """Validate neighbour ranks and distances, and return recall against brute-force search."""
    point_index = {point[:2]: i for i, point in enumerate(points)}
    k = min(5, len(points))
    true_distances = compute_distances(queries, points)
    neighbours_by_pair = {pair: [] for pair in true_distances}
    for product_id, warehouse_id, rank, *neighbour, distance in sorted(results):
        neighbours_by_pair[product_id, warehouse_id].append(
            (rank, point_index[tuple(neighbour)], distance)
        )
    hits = 0
    for pair, ranked in neighbours_by_pair.items():
        ranks, indices, distances = map(list, zip(*ranked, strict=True))
        assert ranks == [*range(1, k + 1)] and len(set(indices)) == k
        assert distances == sorted(distances)
        assert np.abs(true_distances[pair][indices] - distances).max() < TOLERANCE
        hits += np.sum(distances <= np.sort(true_distances[pair])[k - 1] + TOLERANCE)
    return hits / len(results)


def compute_vote_bounds(
    distances: np.ndarray, classes: np.ndarray
) -> tuple[Counter, Counter, float]:
    """Return per-class min and max votes, allowing for ties, and the k-th nearest distance."""
    kth_distance = np.sort(distances)[4]
    certain = distances < kth_distance - TOLERANCE
    possible = distances <= kth_distance + TOLERANCE
    if possible.sum() == 5:
        certain = possible
    return Counter(classes[certain]), Counter(classes[possible]), kth_distance


def load_training_points(spark, data_dir):
    splits = {row[:2]: row.split for row in stratified_split(spark, data_dir).collect()}
    points = [
        row
        for row in fetch_sql_rows(data_dir, TRAINING_VECTORS)
        if splits[row[:2]] == "train"
    ]
    return points, np.array([point[1] for point in points]), splits


def test_nearest_past_placements_are_exact(spark, data_dir):
    results = neighbours.nearest_past_placements(spark, data_dir).collect()
    vectors = (
        fetch_sql_rows(data_dir, sql) for sql in (CANDIDATE_VECTORS, TRAINING_VECTORS)
    )
    assert validate_and_compute_recall(results, *vectors) == 1


def test_approximate_search_has_high_recall_without_second_pass(spark, medium_dir):
    assert "CoGroup" in explain_plan(
        neighbours.nearest_past_placements(spark, medium_dir)
    )
    approx_df = neighbours.approx_nearest_placements(spark, medium_dir)
    assert "CoGroup" not in explain_plan(approx_df)
    results = approx_df.collect()
    vectors = (
        fetch_sql_rows(medium_dir, sql) for sql in (CANDIDATE_VECTORS, TRAINING_VECTORS)
    )
    assert validate_and_compute_recall(results, *vectors) >= 0.9


def measure_edge_case_recall(spark, monkeypatch, miss_share: float = 0.0) -> float:
    """Return recall on data spanning many cells, with duplicates, outliers and unseen values."""
    rng = np.random.default_rng(6)

    def generate_rows(count, index_options, scale):
        for i in range(count):
            numeric_values = (np.floor(rng.pareto(2, 4) * 40) / 400 * scale).tolist()
            indices = [
                options[min(rng.geometric(0.6), len(options)) - 1]
                for options in index_options
            ]
            yield i, 1, *(
                [0.0] * 4 + [4, 12] if i % 3 == 0 else numeric_values + indices
            ), 20

    points = list(generate_rows(6000, [range(4, 11), range(12, 19)], 1))
    queries = list(generate_rows(1500, [[4, None, 11, 5, 10], [12, 18, None, 19]], 2))
    monkeypatch.setattr("stowline.model.neighbours.QUERIES_PER_TASK", 50)
    dfs = (local_frame(spark, rows, ENCODED_SCHEMA) for rows in (queries, points))
    knn_rows = nearest_neighbours(
        *dfs, miss_share=miss_share, points_per_cell=100
    ).collect()
    results = [
        (*r[:2], n + 1, *neighbour[1:], neighbour[0])
        for r in knn_rows
        for n, neighbour in enumerate(r[2])
    ]
    return validate_and_compute_recall(results, queries, points)


@pytest.mark.parametrize("miss_share", [0.0, neighbours.APPROXIMATE_MISS_SHARE])
def test_miss_rate_stays_within_limit(spark, monkeypatch, miss_share):
    assert measure_edge_case_recall(spark, monkeypatch, miss_share) >= 1 - miss_share


def test_small_sample_keeps_partitions_bounded_and_results_exact(spark, monkeypatch):
    original_search = neighbour_join._search

    def bounded_search(queries, points, *args):
        if len(points) > 250:
            raise MemoryError(len(points))
        return original_search(queries, points, *args)

    monkeypatch.setattr(neighbour_join, "_search", bounded_search)
    monkeypatch.setattr(neighbour_join, "_MAX_SAMPLES", 80)
    monkeypatch.setattr(neighbour_join, "POINTS_PER_PART", 200)
    assert measure_edge_case_recall(spark, monkeypatch) == 1


def test_knn_classifies_held_out_rows_by_majority_vote(spark, data_dir):
    points, classes, splits = load_training_points(spark, data_dir)
    true_distances = compute_distances(
        fetch_sql_rows(data_dir, TRAINING_VECTORS), points
    )
    rows = neighbours.knn_classify(spark, data_dir).collect()
    assert len(rows) == len(splits) and {row[:2]: row.split for row in rows} == splits
    for row in rows:
        if row.split == "train":
            assert row[3:] == (None, None, None)
            continue
        min_votes, max_votes, kth_distance = compute_vote_bounds(
            true_distances[row[:2]], classes
        )
        predicted = row.predicted_warehouse_id
        assert row.last_distance == pytest.approx(kth_distance, abs=TOLERANCE)
        assert min_votes[predicted] <= row.votes <= max_votes[predicted]
        assert all(
            (-row.votes, predicted) <= (-votes, label)
            for label, votes in min_votes.items()
        )


def test_tie_breaking_is_deterministic(spark, odd_dir, configure):
    first_run = sorted(neighbours.knn_classify(spark, odd_dir).collect())
    configure({"spark.sql.shuffle.partitions": "11"})
    assert sorted(neighbours.knn_classify(spark, odd_dir).collect()) == first_run


def test_knn_suggests_eligible_warehouse_with_most_votes(spark, data_dir):
    points, classes, _ = load_training_points(spark, data_dir)
    true_distances = compute_distances(
        fetch_sql_rows(data_dir, CANDIDATE_VECTORS), points
    )
    rows = neighbours.knn_suggest_warehouses(spark, data_dir).collect()
    decisions = {row.receipt_id: row for row in rows}
    statuses = dict(fetch_sql_rows(data_dir, f"{VIEWS} FROM statuses"))
    assert {key: row.status for key, row in decisions.items()} == statuses

    assigned_ids = set()
    eligible_sql = f"{VIEWS} SELECT receipt_id, product_id, warehouse_id FROM candidates WHERE fits"
    for receipt_id, product_id, warehouse_id in fetch_sql_rows(data_dir, eligible_sql):
        row = decisions[receipt_id]
        min_votes, max_votes, _ = compute_vote_bounds(
            true_distances[product_id, warehouse_id], classes
        )
        assert (-row.score, row.warehouse_id) <= (
            -min_votes[warehouse_id] / 5,
            warehouse_id,
        )
        if row.warehouse_id == warehouse_id:
            assert row.score <= max_votes[warehouse_id] / 5
            assigned_ids.add(receipt_id)
    assert assigned_ids == {
        key for key, row in decisions.items() if row[2:] != (None, None)
    }


def test_returns_all_past_placements_when_fewer_than_k(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        products=[(1, "a", "Ropa"), (2, "b", "Hogar")],
        warehouses=[(1, "Ropa"), (2, "Hogar,Ropa")],
        receipts=[(1, 1, 1, DAY, 1), (2, 2, 1, DAY, 2), (3, 1, 1, DAY, None)],
    )
    results = neighbours.nearest_past_placements(spark, data_dir).collect()
    vectors = (
        fetch_sql_rows(data_dir, sql) for sql in (CANDIDATE_VECTORS, TRAINING_VECTORS)
    )
    assert len(results) == 4 and validate_and_compute_recall(results, *vectors) == 1


@pytest.mark.parametrize(
    "query",
    [
        neighbours.knn_classify,
        neighbours.nearest_past_placements,
        neighbours.knn_suggest_warehouses,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
