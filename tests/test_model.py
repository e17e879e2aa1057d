"""Tests for model training, persistence and inference, using a small forest."""

import logging
import shutil
from pathlib import Path

import pytest
from stowline.jobs.assign import assign
from stowline.jobs.train import train
from stowline.model import store
from stowline.model.dataset import TrainingDataset
from stowline.model.features import build_candidate_rows
from stowline.model.forest import ForestSettings, PlacementModel
from stowline.model.store import ModelUnavailableError, load_model, save_model
from stowline.plans.placement_sql import CAPACITY_CHECKS
from stowline.sources.commits import CommitLog
from stowline.sources.schemas import PAIR_KEYS
from stowline.sources.tables import Tables
from stowline.sources.written import open_ledger
from tests import by_hand
from tests.support import (
    DAY,
    Stopped,
    assert_rows_equal,
    fetch_sql_rows,
    stop,
    write_tables,
)


def score_catalogue(model, tables):
    scored_df = model.score(build_candidate_rows(tables, None)).select(
        *PAIR_KEYS, "score"
    )
    return {row[:2]: row.score for row in scored_df.collect()}


def test_score_is_predicted_probability_of_candidate_warehouse(
    spark, odd, trained, odd_scores
):
    assert score_catalogue(load_model(spark, trained[1]), odd) == pytest.approx(
        odd_scores
    )
    assert {
        score for (_, warehouse_id), score in odd_scores.items() if warehouse_id == 20
    } == {0}


def test_fit_is_independent_of_partitioning(odd, trained, small_forest, configure):
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    repartitioned = odd.replace(receipts=odd.receipts.repartition(5))
    refitted = PlacementModel.fit(TrainingDataset.prepare(repartitioned), small_forest)
    assert refitted.importances() == trained[0].model.importances()
    assert score_catalogue(refitted, odd) == score_catalogue(trained[0].model, odd)


def test_train_logs_metrics_and_replaces_saved_model(
    spark, odd, trained, tmp_path, caplog
):
    save_model(spark, trained[0].model, str(tmp_path))
    with caplog.at_level(logging.INFO, "stowline"):
        result = train(
            odd, str(tmp_path), ForestSettings(trees=3, max_depth=2), plain_sales=True
        )
    loaded = load_model(spark, str(tmp_path))
    assert loaded.forest.getNumTrees == 3
    assert (
        loaded.preprocessor
        == result.model.preprocessor
        != trained[0].model.preprocessor
    )
    assert (
        f"{loaded.labels.train_rows} train rows, {loaded.labels.test_rows} test"
        in caplog.text
    )
    assert f"Test accuracy: {result.accuracy:.4f}" in caplog.text
    assert caplog.text.count("precision") == len(result.report)
    assert caplog.text.count("Importance") == 10


def test_nothing_is_saved_without_training_rows(spark, empty_dir, tmp_path):
    assert train(Tables.parquet(spark, empty_dir), str(tmp_path)).accuracy is None
    assert not any(tmp_path.iterdir())


@pytest.mark.parametrize("classes", [1, 120])
def test_fit_handles_single_class_and_many_classes(
    spark, tmp_path, small_forest, classes
):
    data_dir = write_tables(
        tmp_path,
        products=[(i, None, None) for i in range(5)],
        warehouses=[(-i, None) for i in range(classes)],
        receipts=[(i, i % 5, 1, DAY, -(i // 5)) for i in range(5 * classes)],
    )
    data = TrainingDataset.prepare(Tables.parquet(spark, data_dir))
    rows = (
        PlacementModel.fit(data, small_forest).with_probabilities(data.rows).collect()
    )
    assert {len(row.probabilities) for row in rows} == {classes}
    assert all(sum(row.probabilities) == pytest.approx(1) for row in rows)


def test_interrupted_save_preserves_previous_model(
    spark, trained, tmp_path, monkeypatch
):
    model_dir = shutil.copytree(trained[1], str(tmp_path / "model"))
    new_model = PlacementModel.fit(
        trained[0].data, ForestSettings(trees=2, max_depth=1)
    )
    monkeypatch.setattr(store, "save_preprocessor", stop)
    with pytest.raises(Stopped):
        save_model(spark, new_model, model_dir)
    assert (
        load_model(spark, model_dir).forest.getNumTrees
        == trained[0].model.forest.getNumTrees
    )


@pytest.mark.parametrize("piece", [store.FOREST, store.PREPROCESSOR, store.LABELS])
@pytest.mark.parametrize("fault", ["missing", "damaged"])
def test_assign_fails_before_writing_on_missing_or_corrupt_artifact(
    odd, trained, tmp_path, piece, fault
):
    ignore = shutil.ignore_patterns("*.crc", piece if fault == "missing" else "")
    model_dir = Path(shutil.copytree(trained[1], tmp_path / "model", ignore=ignore))
    for part_file in model_dir.glob(f"*/{piece}/**/part-*"):
        part_file.write_bytes(b"damage made up for the test")
    with pytest.raises(ModelUnavailableError):
        assign(odd, str(model_dir), str(tmp_path / "ledger"))
    assert not (tmp_path / "ledger").exists()


def test_assign_recovers_from_failed_commit_and_is_idempotent(
    odd, odd_dir, trained, odd_scores, tmp_path, caplog, monkeypatch
):
    ledger_dir = str(tmp_path)
    expected = by_hand.expected_decisions(odd_dir, odd_scores)
    open_ledger(ledger_dir, odd.receipts)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(CommitLog, "publish", stop)
        assign(odd, trained[1], ledger_dir)

    ledger, _ = assign(odd, trained[1], ledger_dir)
    assert_rows_equal(
        ledger.read().select(odd.receipts.columns),
        [
            (*r[:4], expected[r[0]][1]) if r[0] in expected else r
            for r in odd.receipts.collect()
        ],
    )
    assert_rows_equal(
        ledger.reports("decisions"),
        [(receipt_id, *decision) for receipt_id, decision in expected.items()],
    )
    assert f"{ledger.commits[-1].folder}/alerts" in caplog.text

    files_before = sorted(tmp_path.rglob("*"))
    assign(odd, trained[1], ledger_dir)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_every_refusal_is_reported_with_its_score(
    odd, odd_dir, trained, odd_scores, tmp_path
):
    ledger, _ = assign(odd, trained[1], str(tmp_path))
    decisions = by_hand.expected_decisions(odd_dir, odd_scores)
    receipts = {row.receipt_id: row[1:3] for row in odd.receipts.collect()}
    expected = [
        (
            receipt_id,
            warehouse_id,
            *receipts[receipt_id],
            None,
            *details,
            odd_scores[receipts[receipt_id][0], warehouse_id],
            *decisions[receipt_id],
        )
        for receipt_id, warehouse_id, _, *details, fits in fetch_sql_rows(
            odd_dir, CAPACITY_CHECKS
        )
        if not fits
    ]
    assert_rows_equal(ledger.reports("refusals"), expected)


def test_assign_reports_one_alert_per_blocked_category(
    spark, trained, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path,
        products=[(i, None, f"kind {i % 60}") for i in range(120)],
        receipts=[(i, i % 120, 1, DAY, None) for i in range(180)],
    )
    ledger, _ = assign(
        Tables.parquet(spark, data_dir), trained[1], str(tmp_path / "ledger")
    )
    assert_rows_equal(ledger.reports("alerts"), [(f"kind {i}", 3) for i in range(60)])
    assert "No warehouse accepts 60 categories, and 180 receipts wait" in caplog.text


def test_assign_succeeds_without_pending_receipts(odd, trained, tmp_path):
    assigned_tables = odd.replace(receipts=odd.receipts.dropna(subset="warehouse_id"))
    ledger, decisions = assign(assigned_tables, trained[1], str(tmp_path))
    assert decisions.counts == {} and len(ledger.commits) == 1
