"""Small batches shuffle little data regardless of ledger, product catalog and fact table size."""

import random

import pytest

from stowline.jobs.assign import apply_updates, assign
from stowline.sources.tables import Tables
from stowline.sources.written import open_ledger
from stowline.streaming import ledger as ledger_streams
from stowline.streaming.runner import StreamRun, read_table_streams
from tests.support import DAY, NOON, build_pdf, receipt_text, write_tables

NUM_ROWS = 20_000
PDF_BYTES = 2**20


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write a large history with one pending receipt and a few documents and updates."""
    ids = range(1, NUM_ROWS + 1)
    large_pdf = build_pdf(receipt_text("p5"), random.Random(0).randbytes(PDF_BYTES))
    return write_tables(
        tmp_path_factory.mktemp("large"),
        products=[(n, f"p{n}", "Ropa") for n in ids],
        warehouses=[(1, "Ropa")],
        capacities=[(1, n, 100, 0) for n in ids],
        inventory=[(1, n, 5) for n in ids],
        sales_history=[(1, n, 2) for n in ids],
        receipts=[(n, n, 1, DAY, 1 if n > 1 else None) for n in ids],
        assignment_updates=[(1, 7, 2, NOON), (2, NUM_ROWS, 2, NOON)],
        receipt_files=[("0 new.pdf", NOON, large_pdf), ("999.pdf", NOON, large_pdf)],
        receipt_texts=[("scan", receipt_text("p5"))],
    )


@pytest.fixture
def large(spark, large_dir):
    return Tables.parquet(spark, large_dir)


@pytest.fixture
def ledger(large, tmp_path):
    receipts_df = large.receipts.selectExpr("*", "receipt_id || '.pdf' AS path")
    return open_ledger(f"{tmp_path}/ledger", receipts_df)


@pytest.fixture
def shuffles_little(spark, trained, ledger, configure, monkeypatch):
    """Disable size-based broadcast joins and assert that the test's shuffle writes stay small."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("stowline.operators.sizing._SMALL_BYTES_PER_CORE", 0)
    context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    baseline = get_shuffle_write_bytes()
    yield
    assert 0 < get_shuffle_write_bytes() - baseline < NUM_ROWS


pytestmark = pytest.mark.usefixtures("shuffles_little")


def test_assigning_one_product_does_not_shuffle_unrelated_facts(large, trained, ledger):
    assert assign(large, trained[1], ledger.root)[1].counts == {"assigned": 1}


def test_updating_two_receipts_does_not_shuffle_other_receipts(large, ledger):
    assert apply_updates(ledger, large.assignment_updates).count() == 2
    assert apply_updates(ledger, large.assignment_updates).isEmpty()


def test_micro_batches_shuffle_only_referenced_rows(
    spark, large, large_dir, trained, ledger, tmp_path
):
    streams = read_table_streams(spark, large_dir)
    ingest_run = StreamRun(f"{tmp_path}/booking")
    assign_run = StreamRun(f"{tmp_path}/deciding")
    ledger_streams.book_new_deliveries(
        streams.receipt_texts, large.products, ledger, ingest_run
    )
    output_path = f"{tmp_path}/decisions"
    decisions = ledger_streams.assign_incoming_receipts(
        streams.receipts, large, trained[1], output_path, assign_run
    )
    assert (ledger.read().count(), decisions.read().count()) == (NUM_ROWS + 1, 1)
