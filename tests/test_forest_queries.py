"""Tests for the queries that train the full forest: held-out accuracy and mutual consistency."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col

from stowline.model.dataset import TrainingDataset
from stowline.model.forest import DEFAULT_SETTINGS, PlacementModel
from stowline.plans import booking, evaluation, features, features_sql, forest, streams
from stowline.plans.common_sql import VIEWS
from stowline.plans.placement_sql import CAPACITY_CHECKS
from stowline.sources.schemas import SCHEMAS
from stowline.sources.tables import Tables
from tests import by_hand
from tests.support import assert_rows_equal, read_table, fetch_sql_rows, write_tables

FITTING_CANDIDATES_SQL = (
    f"{VIEWS} SELECT receipt_id, warehouse_id FROM candidates WHERE fits"
)


@pytest.fixture(scope="module", autouse=True)
def each_forest_is_fitted_once():
    """Cache fitted forests across tests. Safe because fitting is deterministic (``test_model``)."""
    original_fit, cache = PlacementModel.fit, {}

    def cached_fit(data, settings=DEFAULT_SETTINGS):
        key = data.preprocessor, data.split, settings
        if key not in cache:
            cache[key] = original_fit(data, settings)
        return cache[key]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PlacementModel, "fit", cached_fit)
        yield


@pytest.fixture(scope="module")
def predictions(spark, sample_dir):
    return forest.train_model(spark, sample_dir).collect()


@pytest.fixture(scope="module")
def held_out(predictions):
    return [
        (r.warehouse_id, r.predicted_warehouse_id)
        for r in predictions
        if r.split == "test"
    ]


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    tables = Tables.parquet(spark, sample_dir)
    return by_hand.expected_scores(
        sample_dir, PlacementModel.fit(TrainingDataset.prepare(tables))
    )


@pytest.fixture(scope="module")
def earlier_scores(spark, sample_dir):
    tables = Tables.parquet(spark, sample_dir)
    earlier_tables = tables.replace(
        receipts=tables.receipts.where(col("received_on") < "2024-09-01")
    )
    return by_hand.expected_scores(
        sample_dir, PlacementModel.fit(TrainingDataset.prepare(earlier_tables))
    )


def write_tables_with_receipts(data_dir, output_dir, receipts):
    tables = {table: read_table(data_dir, table) for table in SCHEMAS}
    return write_tables(output_dir, **{**tables, "receipts": receipts})


def test_forest_accuracy_is_comparable_to_category_list_baseline(
    sample_dir, predictions, held_out
):
    category_lists = dict(read_table(sample_dir, "warehouses"))
    train_counts = defaultdict(Counter)
    for row in predictions:
        train_counts[category_lists[row.warehouse_id]][row.warehouse_id] += (
            row.split == "train"
        )
    baseline = mean(
        train_counts[category_lists[actual]].most_common(1)[0][0] == actual
        for actual, _ in held_out
    )
    assert mean(actual == predicted for actual, predicted in held_out) >= baseline - 0.1


def test_every_training_row_has_split_label_and_prediction(
    spark, sample_dir, predictions
):
    classes = sorted({row.warehouse_id for row in predictions})
    split_rows = features.stratified_split(spark, sample_dir).collect()
    expected = [
        (*row[:2], classes.index(row.warehouse_id), row.split) for row in split_rows
    ]
    assert_rows_equal([row[:4] for row in predictions], expected)
    assert all(
        r.predicted_warehouse_id in classes and 0 < r.probability <= 1
        for r in predictions
    )


def test_class_report_counts_held_out_predictions(spark, sample_dir, held_out):
    support, predicted = (Counter(labels) for labels in zip(*held_out, strict=True))
    correct = Counter(actual for actual, pred in held_out if actual == pred)
    totals = len(held_out), len(held_out), correct.total()
    assert_rows_equal(
        [
            row[:4]
            for row in evaluation.forest_class_report(spark, sample_dir).collect()
        ],
        [
            (str(label), support[label], predicted[label], correct[label])
            for label in support | predicted
        ]
        + [("macro", *totals), ("weighted", *totals)],
    )


def test_confusion_matrix_covers_every_class_pair(
    spark, sample_dir, predictions, held_out
):
    category_lists = dict(read_table(sample_dir, "warehouses"))
    classes = {r[1] for r in predictions}
    support = Counter(actual for actual, _ in held_out)
    assert_rows_equal(
        evaluation.forest_confusion(spark, sample_dir),
        [
            (
                actual,
                pred,
                held_out.count((actual, pred)),
                support[actual],
                category_lists[actual] == category_lists[pred],
            )
            for actual in classes
            for pred in classes
        ],
    )


def test_depth_search_selects_smallest_depth_within_tolerance(
    spark, sample_dir, predictions
):
    rows = {
        r.max_depth: r
        for r in evaluation.forest_depth_search(spark, sample_dir).collect()
    }
    test_count = math.ceil(len(predictions) / 5)
    correct = Counter(
        r.split for r in predictions if r.warehouse_id == r.predicted_warehouse_id
    )
    assert sorted(rows) == [4, 8, 12]
    assert {row[1:3] for row in rows.values()} == {
        (len(predictions) - test_count, test_count)
    }
    default_row = rows[DEFAULT_SETTINGS.max_depth]
    assert default_row[3:6] == (
        correct["train"],
        correct["test"],
        correct["test"] / test_count,
    )
    best_accuracy = max(row.test_accuracy for row in rows.values())
    expected_depth = min(
        depth
        for depth, row in rows.items()
        if row.test_accuracy >= best_accuracy - 0.01
    )
    assert [depth for depth, row in rows.items() if row.selected] == [expected_depth]


def test_ablation_shows_label_leakage_from_category_list(
    spark, sample_dir, predictions, held_out
):
    rows = evaluation.forest_feature_ablation(spark, sample_dir).collect()
    support = Counter(actual for actual, _ in held_out)
    accuracy = {row.variant: row.accuracy for row in rows}
    classes = {row.warehouse_id for row in predictions}
    variants = ["standard", "plain_sales", "no_list"]
    expected = [
        (variant, label, support[label]) for variant in variants for label in classes
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert accuracy["standard"] == pytest.approx(
        mean(actual == pred for actual, pred in held_out)
    )
    assert accuracy["no_list"] < accuracy["standard"]


def test_probabilities_form_a_distribution_per_candidate(
    spark, sample_dir, predictions, scores
):
    rows_by_pair = defaultdict(list)
    for row in sorted(forest.forest_probabilities(spark, sample_dir).collect()):
        rows_by_pair[row[:2]].append(row)
    classes = sorted({row[1:3] for row in predictions})
    assert set(rows_by_pair) == {
        row[:2] for row in fetch_sql_rows(sample_dir, features_sql.CANDIDATE_ROWS)
    }
    for pair, rows in rows_by_pair.items():
        probabilities = {row.class_warehouse_id: row.probability for row in rows}
        assert [row[2:4] for row in rows] == classes
        assert sum(probabilities.values()) == pytest.approx(1)
        assert probabilities.get(pair[1], 0) == pytest.approx(scores[pair])
        predicted_classes = [row.class_warehouse_id for row in rows if row.predicted]
        assert predicted_classes == [max(probabilities, key=probabilities.get)]


def test_model_round_trip_preserves_scores(spark, sample_dir, predictions, scores):
    classes = {row.warehouse_id for row in predictions}
    expected = [
        (*pair, pair[1] in classes, score, score) for pair, score in scores.items()
    ]
    assert_rows_equal(forest.saved_model_scores(spark, sample_dir), expected)


def test_importances_rank_every_feature(spark, sample_dir):
    rows = forest.feature_importances(spark, sample_dir).collect()
    expected_features = fetch_sql_rows(sample_dir, features_sql.FITTED_FEATURES)
    assert_rows_equal([row[:2] for row in rows], [row[:2] for row in expected_features])
    assert sum(row.importance for row in rows) == pytest.approx(1)
    rows.sort(key=lambda row: (-row.importance, row.feature_index))
    assert [row[3:] for row in rows] == [
        (rank, rank <= 10) for rank in range(1, len(rows) + 1)
    ]


def test_suggestions_flag_best_candidate_with_capacity(spark, sample_dir, scores):
    decisions = by_hand.expected_decisions(sample_dir, scores)
    candidates_sql = (
        f"{VIEWS} SELECT receipt_id, warehouse_id, product_id, fits FROM candidates"
    )
    expected = []
    for receipt_id, warehouse_id, product_id, fits in fetch_sql_rows(
        sample_dir, candidates_sql
    ):
        score = scores[product_id, warehouse_id]
        is_chosen = decisions[receipt_id][1] == warehouse_id
        expected.append((receipt_id, warehouse_id, product_id, fits, score, is_chosen))
    assert_rows_equal(forest.suggest_warehouses(spark, sample_dir), expected)


def test_reservation_uses_forest_scores(spark, sample_dir, scores):
    reservations_df = forest.forest_assign_with_reservation(spark, sample_dir)
    assert_rows_equal(
        reservations_df, by_hand.expected_reservations(sample_dir, scores)
    )


def test_calibration_bins_held_out_rows_by_confidence(spark, sample_dir, predictions):
    bins = defaultdict(list)
    for row in predictions:
        if row.split == "test":
            correct = float(row.warehouse_id == row.predicted_warehouse_id)
            bins[min(int(row.probability * 10), 9) * 10].append(
                (row.probability, correct)
            )
    assert_rows_equal(
        evaluation.forest_calibration(spark, sample_dir),
        [
            (bin_start, len(rows), *map(mean, zip(*rows, strict=True)))
            for bin_start, rows in bins.items()
        ],
    )


def test_batch_and_streaming_assignments_match(spark, sample_dir, scores):
    decisions = by_hand.expected_decisions(sample_dir, scores)
    expected = []
    for *receipt, warehouse_id in read_table(sample_dir, "receipts"):
        status, warehouse_id, _ = decisions.get(
            receipt[0], ("already_assigned", warehouse_id, None)
        )
        expected.append((*receipt, warehouse_id, status))
    assert_rows_equal(booking.assign_pending(spark, sample_dir), expected)
    streamed_df = streams.incremental_assign(spark, sample_dir)
    assert_rows_equal(
        streamed_df,
        [(receipt_id, *decision) for receipt_id, decision in decisions.items()],
    )


def test_refusals_cover_existing_and_appended_receipts(
    spark, sample_dir, scores, tmp_path
):
    receipts = {
        row.receipt_id: row
        for row in booking.receipt_append(spark, sample_dir).collect()
    }
    appended_dir = write_tables_with_receipts(
        sample_dir, tmp_path, [row[:5] for row in receipts.values()]
    )
    decisions = by_hand.expected_decisions(appended_dir, scores)
    expected = []
    for receipt_id, warehouse_id, _, *details, fits in fetch_sql_rows(
        appended_dir, CAPACITY_CHECKS
    ):
        _, product_id, quantity, _, _, path = receipts[receipt_id]
        if not fits:
            score = scores[product_id, warehouse_id]
            expected.append(
                (
                    receipt_id,
                    warehouse_id,
                    product_id,
                    quantity,
                    path,
                    *details,
                    score,
                    *decisions[receipt_id],
                )
            )
    assert_rows_equal(booking.refused_candidates(spark, sample_dir), expected)


def replay_receipts(data_dir, output_dir, pair_scores):
    assigned_sql = (
        "FROM receipts WHERE received_on >= '2024-09-01' AND warehouse_id IS NOT NULL"
    )
    later_receipts = fetch_sql_rows(data_dir, assigned_sql)
    pending_dir = write_tables_with_receipts(
        data_dir, output_dir, [(*row[:4], None) for row in later_receipts]
    )
    decisions = by_hand.expected_decisions(pending_dir, pair_scores)
    eligible = fetch_sql_rows(pending_dir, FITTING_CANDIDATES_SQL)
    for receipt_id, *_, actual in later_receipts:
        status, suggested, _ = decisions[receipt_id]
        is_eligible = (receipt_id, actual) in eligible
        yield receipt_id, actual, status, is_eligible, suggested, suggested == actual


def test_backtest_assigns_later_receipts_with_earlier_model(
    spark, sample_dir, earlier_scores, tmp_path
):
    expected = replay_receipts(sample_dir, tmp_path, earlier_scores)
    assert_rows_equal(evaluation.placement_backtest(spark, sample_dir), expected)


def test_scorers_are_compared_on_same_backtest_receipts(
    spark, sample_dir, earlier_scores, tmp_path
):
    earlier_receipts = fetch_sql_rows(
        sample_dir, "FROM receipts WHERE received_on < '2024-09-01'"
    )
    scorers = {
        "forest": earlier_scores,
        "history": by_hand.expected_history_scores(
            write_tables_with_receipts(sample_dir, tmp_path / "past", earlier_receipts)
        ),
        "lowest_id": defaultdict(float),
    }
    expected = []
    for name, pair_scores in scorers.items():
        rows = list(replay_receipts(sample_dir, tmp_path / name, pair_scores))
        eligible_count = sum(row[3] for row in rows)
        match_count = sum(row[5] for row in rows)
        expected.append(
            (name, len(rows), eligible_count, match_count, match_count / eligible_count)
        )
    assert_rows_equal(evaluation.scorer_comparison(spark, sample_dir), expected)


def test_retrain_impact_compares_old_and_new_decisions(
    spark, sample_dir, earlier_scores, scores
):
    old, new = (
        by_hand.expected_decisions(sample_dir, pair_scores)
        for pair_scores in (earlier_scores, scores)
    )
    candidate_counts = Counter(
        receipt_id
        for receipt_id, _ in fetch_sql_rows(sample_dir, FITTING_CANDIDATES_SQL)
    )
    assert_rows_equal(
        evaluation.retrain_impact(spark, sample_dir),
        [
            (k, n, *old[k][1:], *new[k][1:], old[k][1] != new[k][1])
            for k, n in candidate_counts.items()
        ],
    )


@pytest.mark.parametrize(
    "query",
    [
        forest.train_model,
        forest.suggest_warehouses,
        forest.forest_probabilities,
        forest.saved_model_scores,
        forest.feature_importances,
        evaluation.forest_class_report,
        evaluation.forest_confusion,
        evaluation.forest_feature_ablation,
        evaluation.placement_backtest,
        evaluation.retrain_impact,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
