"""Test first-come, first-served capacity reservation against a sequential reference."""

import random
from itertools import batched
from statistics import median_high

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from stowline.operators import placement, reservation
from stowline.operators.history import score_by_history
from stowline.plans.placement import assign_with_reservation
from stowline.sources.tables import Tables
from tests import by_hand
from tests.support import DAY, assert_rows_equal, write_tables

MIXED_QUANTITIES = [1, 2, 5, 12, 40, 0, -6]


def reserve_in_blocks(spark, data_dir, block_rows):
    tables = Tables.parquet(spark, data_dir)
    pending_df = placement.filter_pending(tables.receipts)
    return reservation.reserve_capacity(
        pending_df, tables, score_by_history(tables, pending_df), block_rows
    )


def test_matches_sequential_reference(spark, data_dir):
    assert_rows_equal(
        assign_with_reservation(spark, data_dir),
        by_hand.expected_reservations(data_dir),
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert assign_with_reservation(spark, empty_dir).isEmpty()


def test_handles_mix_of_long_and_short_queues(spark, odd_dir):
    assert_rows_equal(
        reserve_in_blocks(spark, odd_dir, 3), by_hand.expected_reservations(odd_dir)
    )


def test_returns_free_capacity_and_rejections_do_not_block_later_receipts():
    allocation = reservation.allocate_first_fit(
        [8, 8, 8, 2, -7, 7, 0], limits=[10, None, 9], opening=[0, 0, 0]
    )
    assert allocation.choices == [0, 2, None, 0, 0, 0, 0]
    assert allocation.stocks_after == [8, 8, None, 10, 3, 10, 10]


@pytest.mark.parametrize(
    ("max_units", "sizes"),
    [
        pytest.param([50, 80, 30], MIXED_QUANTITIES, id="full at once"),
        pytest.param([10**9] * 3, MIXED_QUANTITIES, id="never full"),
        pytest.param([9_000, 14_000, 7_000], MIXED_QUANTITIES, id="filling up in turn"),
        pytest.param([0, 20_000, None], MIXED_QUANTITIES, id="partly undefined"),
        pytest.param(
            [50, 80, 30], [12, 12, 24, 24, 48, 0, -12], id="never exactly full"
        ),
        pytest.param(
            [500, 800, 300], [12, 12, 24, 24, 48, -5, -7], id="cartons and odd returns"
        ),
    ],
)
def test_long_queue_converges_in_far_fewer_passes_than_blocks(
    spark, tmp_path, monkeypatch, max_units, sizes
):
    quantities = random.Random(5).choices(sizes, weights=[9, 9, 9, 9, 4, 1, 1], k=4900)
    data_dir = write_tables(
        tmp_path,
        products=[(1, "Botas", "Calzado")],
        warehouses=[(warehouse_id, "Calzado") for warehouse_id in range(3)],
        capacities=[
            (warehouse_id, 1, units, None)
            for warehouse_id, units in enumerate(max_units)
        ],
        inventory=[(0, 1, 60), (1, 1, -5)],
        receipts=[(i**2, 1, units, DAY, None) for i, units in enumerate(quantities)],
    )
    materialize_calls = []
    original_materialize = reservation.materialize

    def spy_materialize(df, purpose):
        materialize_calls.append(purpose)
        return original_materialize(df, purpose)

    monkeypatch.setattr(reservation, "materialize", spy_materialize)
    assert_rows_equal(
        reserve_in_blocks(spark, data_dir, 70), by_hand.expected_reservations(data_dir)
    )
    assert 1 <= materialize_calls.count("chain") <= 10


def run_reservation_passes(
    quantities: list[int], limits: list[int], block_rows: int
) -> tuple[list, int]:
    """Run one queue to convergence and return its choices and the number of block evaluations."""
    blocks = list(batched(quantities, block_rows))
    choices = {}

    def evaluate_block(
        block_id: int, opening: list[int], progress: list[int] | None
    ) -> dict:
        allocation = reservation.allocate_first_fit(
            blocks[block_id], limits, opening
        )._asdict()
        choices[block_id], _ = allocation.pop("choices"), allocation.pop("stocks_after")
        stats = {
            "receipts": block_rows,
            "usual_quantity": median_high(blocks[block_id]),
        }
        inputs = {
            "block": block_id,
            "opening": opening,
            "limits": limits,
            "progress": progress,
        }
        return inputs | allocation | stats

    summaries = [evaluate_block(n, [0] * len(limits), None) for n in range(len(blocks))]
    num_evaluations = len(blocks)
    while retries := reservation.chained(pa.Table.from_pylist(summaries)).filter(
        pc.field("retry")
    ):
        for retry in retries.to_pylist():
            summaries[retry["block"]] = evaluate_block(
                retry["block"], retry["handed_over"], retry["progress"]
            )
        summaries[0]["progress"], num_evaluations = retry[
            "progress"
        ], num_evaluations + len(retries)
    return [
        choice for block_id in sorted(choices) for choice in choices[block_id]
    ], num_evaluations


@pytest.mark.parametrize("blocks", [20, 80, 320])
@pytest.mark.parametrize(
    ("sizes", "servings_per_block"),
    [([12, 24, 48], 3), ([100, 101], 14)],
    ids=["cartons", "never forgetting"],
)
def test_evaluations_per_block_are_bounded_with_irregular_returns(
    blocks, sizes, servings_per_block
):
    quantities = random.Random(1).choices(sizes * 120 + [-1, -5, -7], k=200 * blocks)
    limits = [950, 285]
    choices, num_evaluations = run_reservation_passes(quantities, limits, 200)
    assert choices == reservation.allocate_first_fit(quantities, limits, [0, 0]).choices
    assert num_evaluations <= servings_per_block * blocks
