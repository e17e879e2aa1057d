"""Streaming results match batch regardless of arrival order, micro-batch boundaries or restarts."""

import datetime
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from stowline.jobs.assign import assign
from stowline.model.store import ModelUnavailableError
from stowline.plans import features_sql, streams, streams_sql
from stowline.plans.common_sql import VIEWS
from stowline.sources.commits import CommitLog
from stowline.sources.schemas import DELIVERY_KEYS
from stowline.sources.written import LEDGER, SNAPSHOT, VersionedTable, open_ledger
from stowline.streaming import ledger as ledger_streams
from stowline.streaming import totals
from stowline.streaming.runner import StreamRun, read_table_streams
from tests import by_hand
from tests.support import (
    Stopped,
    append_rows,
    assert_matches_sql,
    assert_rows_equal,
    build_pdf,
    read_table,
    receipt_text,
    fetch_sql_rows,
)

NEW_DELIVERIES_SQL = f"""{VIEWS}
SELECT product_id, quantity, received_on, list(path)
FROM accepted_documents ANTI JOIN receipts USING (product_id, quantity, received_on) GROUP BY ALL
"""


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def ledger(odd, target):
    return open_ledger(target, odd.receipts)


@pytest.fixture
def feed(spark, odd_dir, tmp_path, target, monkeypatch):
    """Run a streaming job over the edge-case tables, shuffled and split into three batches.

    Each batch's files have an older modification time than the previous batch's. A failure is
    injected just before the second batch commits and just after the third, and the job is
    restarted each time.
    """
    original_publish = CommitLog.publish

    def make_failing_publish(after_commit: bool):
        def publish_and_fail(commit_log, pending_commit):
            if after_commit or pending_commit.kind == SNAPSHOT:
                original_publish(commit_log, pending_commit)
            raise Stopped

        return publish_and_fail

    def run_with_restarts(table_names, job):
        source_dir = tmp_path / "arriving"
        rng = random.Random(8)
        tables = {name: read_table(odd_dir, name) for name in table_names}
        tables = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
        for step, failing_publish in enumerate(
            [
                None,
                make_failing_publish(after_commit=False),
                make_failing_publish(after_commit=True),
            ]
        ):
            for name, rows in tables.items():
                os.utime(
                    append_rows(source_dir, name, rows[step::3]),
                    (1e9 - step * 1e8,) * 2,
                )
            if failing_publish:
                with monkeypatch.context() as patch:
                    patch.setattr(CommitLog, "publish", failing_publish)
                    with pytest.raises(StreamingQueryException, match="Stopped"):
                        job(read_table_streams(spark, str(source_dir)))
            job(read_table_streams(spark, str(source_dir)))
        files_before = sorted(Path(target).rglob("*"))
        result = job(read_table_streams(spark, str(source_dir)))
        assert sorted(Path(target).rglob("*")) == files_before
        return result

    return run_with_restarts


def assert_each_new_delivery_is_booked_once(booked_df, data_dir):
    paths_by_key = {
        row[:3]: row[3] for row in fetch_sql_rows(data_dir, NEW_DELIVERIES_SQL)
    }
    rows = booked_df.select(*DELIVERY_KEYS, "path").collect()
    assert_rows_equal([row[:3] for row in rows], paths_by_key)
    assert all(row.path in paths_by_key[row[:3]] for row in rows)
    assert_ids_are_new(booked_df, data_dir)


def assert_ids_are_new(booked_df, data_dir):
    ids = [row.receipt_id for row in booked_df.collect()]
    assert len(set(ids)) == len(ids)
    assert min(ids) > max(
        receipt_id for receipt_id, *_ in read_table(data_dir, "receipts")
    )


def test_sales_totals(feed, odd_dir, target, run):
    table = feed(
        ["sales_history"],
        lambda sources: totals.maintain_sales_totals(
            sources.sales_history, target, run
        ),
    )
    assert_matches_sql(table.read(), odd_dir, streams_sql.SALES_TOTALS)


def test_training_rows(feed, odd, odd_dir, target, run):
    table = feed(
        ["receipts", "sales_history"],
        lambda sources: totals.maintain_training_rows(
            sources.receipts, sources.sales_history, odd, target, run
        ),
    )
    assert_matches_sql(table.read(), odd_dir, features_sql.TRAINING_ROWS)


def test_waiting_times(feed, odd_dir, target, run):
    table = feed(
        ["receipts", "assignment_updates"],
        lambda sources: totals.maintain_waiting_times(
            sources.receipts, sources.assignment_updates, target, run
        ),
    )
    assert_matches_sql(table.read(), odd_dir, streams_sql.WAITING_TIMES)


def test_daily_intake(feed, odd, odd_dir, target, run):
    table = feed(
        ["receipts"],
        lambda sources: totals.maintain_daily_intake(
            sources.receipts, odd.products, target, run
        ),
    )
    assert_matches_sql(table.read(), odd_dir, streams_sql.DAILY_INTAKE)


def test_category_alerts(feed, odd, odd_dir, target, run):
    table = feed(
        ["receipts"],
        lambda sources: totals.maintain_category_alerts(
            sources.receipts, odd, target, run
        ),
    )
    assert_matches_sql(table.read(), odd_dir, streams_sql.CATEGORY_ALERTS)


def test_merge_updates(feed, odd_dir, ledger, run):
    feed(
        ["assignment_updates"],
        lambda sources: ledger_streams.merge_updates(
            sources.assignment_updates, ledger, run
        ),
    )
    current_df = ledger.read().drop("path", "issued_at")
    assert_matches_sql(current_df, odd_dir, streams_sql.CURRENT_RECEIPTS)


def test_assign_incoming_receipts(feed, odd, odd_dir, trained, odd_scores, target, run):
    table = feed(
        ["receipts"],
        lambda sources: ledger_streams.assign_incoming_receipts(
            sources.receipts, odd, trained[1], target, run
        ),
    )
    expected = by_hand.expected_decisions(odd_dir, odd_scores)
    assert_rows_equal(
        table.read(), [(key, *decision) for key, decision in expected.items()]
    )


def test_assignment_without_model_fails_before_writing(
    spark, odd, odd_dir, tmp_path, target, run
):
    receipts = read_table_streams(spark, odd_dir).receipts
    with pytest.raises(ModelUnavailableError):
        ledger_streams.assign_incoming_receipts(
            receipts, odd, str(tmp_path / "no model"), target, run
        )
    assert not any(tmp_path.iterdir())


def test_book_new_deliveries(feed, odd, odd_dir, ledger, run):
    book_deliveries = ledger_streams.book_new_deliveries
    feed(
        ["receipt_texts"],
        lambda sources: book_deliveries(
            sources.receipt_texts, odd.products, ledger, run
        ),
    )
    assert_each_new_delivery_is_booked_once(
        ledger.read().dropna(subset="path"), odd_dir
    )


def test_assign_gives_same_decisions_for_raw_and_aggregated_sales(
    spark, odd, odd_dir, trained, odd_scores, target, run, tmp_path
):
    totals_table = totals.maintain_sales_totals(
        read_table_streams(spark, odd_dir).sales_history, target, run
    )
    tables_with_totals = odd.replace(sales_history=totals.totals_as_sales(totals_table))
    ledger, _ = assign(tables_with_totals, trained[1], str(tmp_path / "ledger"))
    expected = by_hand.expected_decisions(odd_dir, odd_scores)
    assert_rows_equal(
        ledger.reports("decisions"),
        [(key, *decision) for key, decision in expected.items()],
    )


def test_polling_ingests_individual_files_and_new_sales(
    spark, odd, trained, target, tmp_path
):
    inbox = tmp_path / "inbox"
    run = StreamRun(str(tmp_path / "progress"), poll="1 second")
    inbox.mkdir()
    append_rows(tmp_path, "sales_history", [(20, -3, 1)])
    sales = read_table_streams(spark, str(tmp_path)).sales_history
    totals_dir = f"{tmp_path}/totals"

    def wait_for_row(table_dir, table_spec, condition):
        deadline = time.monotonic() + 120
        while (
            VersionedTable(spark, table_dir, table_spec)
            .read()
            .where(condition)
            .isEmpty()
        ):
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.3)

    with ThreadPoolExecutor() as executor:
        job_args = str(inbox), sales, odd, trained[1], target, totals_dir, run
        job_future = executor.submit(ledger_streams.put_away, *job_args)
        try:
            for name in ["a.pdf", "_x.pdf"]:
                (tmp_path / name).write_bytes(build_pdf(receipt_text("Pecera")))
                (tmp_path / name).rename(inbox / name)
                wait_for_row(target, LEDGER, f"path = '{name}' AND warehouse_id = 20")
            sales_file = append_rows(tmp_path / "later", "sales_history", [(20, -3, 4)])
            sales_file.rename(tmp_path / "sales_history.parquet" / "later.parquet")
            wait_for_row(totals_dir, totals.SALES_TOTALS, "units_sold = 5")
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
            job_future.result()


def test_micro_batches_enable_aqe_for_skew_handling(spark, odd_dir, ledger, run):
    aqe_settings = []
    run.for_each_batch(
        read_table_streams(spark, odd_dir).receipts,
        ledger,
        lambda batch_df, _: aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        ),
    )
    assert aqe_settings == ["true"]


def test_state_partitions_apply_without_changing_session_conf(
    spark, odd_dir, target, tmp_path
):
    conf_before = spark.conf.getAll
    run = StreamRun(str(tmp_path / "progress"), state_partitions=3)
    totals.maintain_sales_totals(
        read_table_streams(spark, odd_dir).sales_history, target, run
    )
    assert len(list(tmp_path.glob("progress/state/0/[0-9]*"))) == 3
    assert spark.conf.getAll == conf_before
