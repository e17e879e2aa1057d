"""Overflow from a barcode scanned as a quantity fails no job and nulls only its group's total."""

import pytest
from stowline.jobs.cycle import run_cycle
from stowline.plans import documents, placement, streams
from stowline.sources.tables import Tables
from tests.support import (
    DAY,
    NOON,
    assert_rows_equal,
    build_pdf,
    receipt_text,
    write_tables,
)

MAX_LONG = 2**63 - 1
MODULES = [
    "audits",
    "capacity",
    "documents",
    "features",
    "neighbours",
    "placement",
    "profiles",
]
JOBS = [
    "inventory_posting",
    "stream_sales_totals",
    "stream_training_set",
    "train_choice_ranker",
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    texts = [receipt_text(quantity=MAX_LONG)] * 2 + [receipt_text("Nada")]
    deliveries = [(product_id, MAX_LONG, DAY) for product_id in (1, 1, 2, 2, 9, 9)] + [
        (3, 7, DAY)
    ]
    return write_tables(
        tmp_path_factory.mktemp("bar-codes"),
        products=[
            (1, "Botas", "Calzado"),
            (2, "Mesa", "Hogar"),
            (3, "Pez", "Acuarios"),
        ],
        warehouses=[(1, "Calzado"), (2, "Calzado"), (3, "Calzado")],
        capacities=[
            (1, 1, MAX_LONG, MAX_LONG),
            (2, 1, MAX_LONG, 1),
            (1, 2, MAX_LONG, 1),
            (3, 1, 10, 1),
        ],
        inventory=[(1, 1, -MAX_LONG), (1, 2, -MAX_LONG), (3, 1, MAX_LONG)],
        sales_history=[(1, 1, MAX_LONG)] * 2,
        receipts=[
            (n, *delivery, n // 7 or None) for n, delivery in enumerate(deliveries * 3)
        ],
        assignment_updates=[(n, n, 3, NOON) for n in range(9)],
        receipt_files=[
            (f"{n}.pdf", NOON, build_pdf(text)) for n, text in enumerate(texts)
        ],
        receipt_texts=[(str(n), text) for n, text in enumerate(texts)],
    )


def test_overflowing_totals_are_null_and_other_totals_are_exact(spark, data_dir):
    def collect_units(query, key: str) -> dict:
        return dict(query(spark, data_dir).select(key, "units").collect())

    blocked_units = {"Hogar": None, "Acuarios": 7}
    assert collect_units(documents.ingest_summary, "status") == {
        "accepted": None,
        "unknown_product": 0,
    }
    assert collect_units(placement.pending_backlog, "category") == {
        "": None,
        "Calzado": None,
        **blocked_units,
    }
    assert collect_units(streams.stream_category_alerts, "category") == blocked_units
    assert collect_units(streams.stream_daily_intake, "category")["acuarios"] == 3 * 7


def test_cycle_ingests_trains_and_assigns_despite_overflow(
    spark, data_dir, small_forest, tmp_path
):
    tables = Tables.parquet(spark, data_dir)
    output_dirs = (f"{tmp_path}/model", f"{tmp_path}/ledger")
    trace = run_cycle(tables, tables.receipt_files, *output_dirs, small_forest)
    assert_rows_equal(
        trace.select("quantity", "warehouse_id"),
        [(MAX_LONG, 1), (MAX_LONG, 1), (None, None)],
    )
