"""Tests for exactly-once posting of warehouse assignment updates to stock."""

from datetime import timedelta

import pytest

from stowline.jobs import posting
from stowline.jobs.posting import stock_to_inventory, post_updates
from stowline.plans import booking_sql
from stowline.plans.capacity import placement_headroom
from stowline.sources.tables import Tables
from tests.support import (
    DAY,
    NOON,
    Stopped,
    assert_rows_equal,
    fetch_sql_rows,
    stop,
    write_tables,
)


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "ledger"), str(tmp_path / "stock")


def test_inbound_and_outbound_moves_update_stock_and_headroom(spark, tmp_path, folders):
    updates = [
        (1, 2, NOON),
        (1, 1, NOON - timedelta(1)),
        (2, 2, NOON),
        (3, 1, NOON),
        (4, 3, NOON),
    ]
    receipts = [
        (1, 7, 10, DAY, None),
        (2, 7, 5, DAY, 1),
        (3, 7, 8, DAY, 1),
        (4, 7, None, DAY, 1),
    ]
    data_dir = write_tables(
        tmp_path / "tables",
        products=[(7, "Botas", "Calzado")],
        warehouses=[(2, "Calzado")],
        capacities=[(2, 7, 100, 0)],
        inventory=[(1, 7, 3), (1, 7, 4), (1, None, 9)],
        receipts=receipts,
        assignment_updates=[
            (update_id, *update) for update_id, update in enumerate(updates)
        ]
        * 2,
    )
    tables = Tables.parquet(spark, data_dir)
    stock = post_updates(tables, *folders)
    assert_rows_equal(stock.read(), [(1, 7, 4, 0, 5, -1), (2, 7, 0, 15, 0, 15)])
    headroom_df = placement_headroom(
        spark, tables.replace(inventory=stock_to_inventory(stock))
    )
    assert headroom_df.first().headroom == 80


def test_batched_posting_recovers_from_failure_and_is_idempotent(
    odd, odd_dir, folders, tmp_path, monkeypatch
):
    def post_batch(batch_id: int) -> None:
        batch_df = odd.assignment_updates.where(f"update_id % 3 = {batch_id}")
        post_updates(odd.replace(assignment_updates=batch_df), *folders)

    post_batch(2)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(posting, "_after", stop)
        post_batch(0)
    post_batch(1)
    files_before = sorted(tmp_path.rglob("*"))
    stock = post_updates(odd, *folders).read().collect()

    expected = fetch_sql_rows(odd_dir, booking_sql.POSTED_STOCK)
    assert {row[:2]: row[5] for row in stock if row[5]} == {
        x[:2]: x[5] for x in expected if x[5]
    }
    assert sorted(tmp_path.rglob("*")) == files_before
