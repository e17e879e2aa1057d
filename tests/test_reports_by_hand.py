"""Test each report against hand-computed results, including boundary values and ties."""

from datetime import date, timedelta

import pytest

from stowline.plans import audits, capacity, categories, evaluation, placement, profiles
from tests.support import DAY, NOON, assert_rows_equal, write_tables

BEFORE = date(2024, 8, 31)
CUT_OFF = date(2024, 9, 1)
BOTH_CAPACITY_VIOLATIONS = "over_occupancy,insufficient_space"

# Product 1 has room for exactly 10 more units in warehouse 1 and is at exactly 95% in warehouse 2.
TIGHT_CAPACITY_TABLES = {
    "products": [(1, "Botas", "Calzado"), (2, "Gorra", "Ropa")],
    "warehouses": [(1, "Calzado,Ropa"), (2, "calzado"), (3, None)],
    "capacities": [(1, 1, 100, 90), (2, 1, 20, 19)],
    "inventory": [(1, 1, 85), (2, 1, 19), (1, 2, 4)],
    "sales_history": [(1, 1, 3), (1, 1, 3), (1, 1, -1), (1, 1, None)],
    "receipts": [
        (1, 1, 10, DAY - timedelta(30), None),
        (2, 1, 11, DAY - timedelta(31), None),
        (3, 1, 0, None, None),
        (4, 2, 5, DAY, None),
        (5, 1, None, DAY, None),
        (6, 1, 1, DAY, None),
    ],
    "assignment_updates": [
        (update_id, receipt_id, warehouse_id, NOON)
        for update_id, (receipt_id, warehouse_id) in enumerate(
            [(1, 2), (1, 1), (2, 1), (3, 9), (4, 2), (5, 1), (6, None), (7, 1)]
        )
    ],
}
TIGHT_CAPACITY_EXPECTED = {
    placement.pending_backlog: [
        ("Calzado", 5, 1, 22, DAY - timedelta(31), 1),
        ("Ropa", 1, 1, 5, DAY, 0),
    ],
    placement.capacity_check: [
        (1, 1, 95, 0.95, 15, "", True),
        (1, 2, 29, 1.45, 1, BOTH_CAPACITY_VIOLATIONS, False),
        (2, 1, 96, 0.96, 15, "over_occupancy", False),
        (2, 2, 30, 1.5, 1, BOTH_CAPACITY_VIOLATIONS, False),
        (3, 1, 85, 0.85, 15, "", True),
        (3, 2, 19, 0.95, 1, "", True),
        (4, 1, 9, None, None, "capacity_undefined", False),
        (6, 1, 86, 0.86, 15, "", True),
        (6, 2, 20, 1.0, 1, "over_occupancy", False),
    ],
    capacity.placement_headroom: [
        (1, 1, 100, 85, 10, 10),
        (1, 2, 20, 19, 0, 10),
        (2, 1, 0, 4, 0, 0),
    ],
    capacity.rejection_summary: [
        (1, 5, 3, 1, 0, 1),
        (2, 4, 1, 3, 2, 0),
        (3, 0, 0, 0, 0, 0),
    ],
    capacity.joint_overfill: [(1, 1, 3, 11, 100, 85, 0.96, 1)],
    capacity.occupancy_limit_sweep: [
        ("calzado", 70, 4, 0, 0, 0),
        ("calzado", 80, 4, 0, 0, 0),
        ("calzado", 90, 4, 2, 2, 1),
        ("calzado", 95, 4, 4, 3, 11),
        ("calzado", 100, 4, 6, 4, 22),
        *(("ropa", percent, 1, 0, 0, 0) for percent in (70, 80, 90, 95, 100)),
    ],
    capacity.warehouse_outage_impact: [
        (1, 3, 2, 1, 11),
        (2, 1, 0, 0, 0),
        (3, 0, 0, 0, 0),
    ],
    capacity.capacity_shortfall: [(2, 1, 11, 1, 102, 2), (4, 2, 5, 1, 10, 10)],
    capacity.warehouse_occupancy: [
        (1, 1, 100, 85, 0.85, 0, 1),
        (2, 1, 20, 19, 0.95, 0, 0),
        (3, 0, 0, 0, None, 0, 0),
    ],
    capacity.below_minimum_stock: [(1, 1, 90, 85, 5, 5, 22)],
    audits.update_request_audit: [
        (1, 1, 1, "ok"),
        (2, 2, 1, "no_capacity"),
        (3, 3, 9, "unknown_warehouse"),
        (4, 4, 2, "not_accepted"),
        (5, 5, 1, "invalid_quantity"),
        (7, 7, 1, "unknown_receipt"),
    ],
}

DIRTY_DATA_TABLES = {
    "products": [
        (0, "Cero", "Ropa"),
        (1, "Gorra", "Ropa"),
        (2, "Gorra", "Hogar"),
        (3, "gorra", None),
        (4, "Caja\xa0", "Ropa"),
        (5, None, "Ropa"),
        (6, None, "Ropa"),
    ],
    "warehouses": [(1, "Ropa")],
    "capacities": [
        (1, 1, 50, 0),
        (1, 1, 50, 0),
        (1, 1, 70, None),
        *[(None, 1, 5, 0)] * 2,
    ],
    "inventory": [(9, 8, None)] * 2,
    "sales_history": [(1, 8, 4), (1, 8, -1), (1, None, 7)],
    "receipts": [
        (10, 1, 5, DAY, 1),
        (11, 1, 5, DAY, None),
        (12, 1, 5, DAY, 9),
        (13, 0, None, DAY, 1),
        (14, 0, None, DAY, 1),
        (15, 0, 1, DAY, 1),
        (16, 2, 1, DAY, 1),
        (17, 3, 1, DAY, 1),
        (18, None, 1, DAY, 1),
        (19, 8, 1, DAY, 1),
    ],
}
DIRTY_DATA_EXPECTED = {
    audits.repeated_pair_audit: [
        ("capacities", 1, 1, 3, 2, 50, 70),
        ("inventory", 9, 8, 2, 1, None, None),
    ],
    audits.dangling_id_audit: [
        ("receipts", "product_id", 8, 1, 1),
        ("receipts", "warehouse_id", 9, 1, 5),
        ("inventory", "product_id", 8, 2, 0),
        ("inventory", "warehouse_id", 9, 2, 0),
        ("sales_history", "product_id", 8, 2, 3),
    ],
    audits.duplicate_receipts: [
        (11, 1, 5, DAY, 10, 1, False),
        (12, 1, 5, DAY, 10, 2, True),
    ],
    audits.unreachable_products: [
        (0, "Cero", "zero_id", 0, 3),
        (1, "Gorra", "shared_name", 1, 3),
        (2, "Gorra", "shared_name", 1, 1),
        (4, "Caja\xa0", "untidy_name", 0, 0),
        (5, None, "no_name", 0, 0),
        (6, None, "no_name", 0, 0),
    ],
    audits.past_assignment_audit: [
        (1, "ok", 3, 2, 3 / 8),
        (1, "capacity_undefined", 1, 1, 1 / 8),
        (1, "not_accepted", 1, 1, 1 / 8),
        (1, "no_category", 3, 2, 3 / 8),
        (9, "unknown_warehouse", 1, 1, 1.0),
    ],
}

CATEGORY_LIST_TABLES = {
    "products": [
        (1, "a", "Ropa"),
        (2, "b", "ROPA"),
        (3, "c", "Baño"),
        (4, "d", "Ropa "),
    ],
    "warehouses": [
        (1, '["Ropa", " ropa"]'),
        (2, "{Ropa,bano}"),
        (3, None),
        (4, "None"),
    ],
    "warehouse_lists": [(1, ["ROPA, Baño", None]), (2, [])],
    "inventory": [(1, 3, 2), (1, 3, 6)],
    "receipts": [
        (1, 3, 1, DAY, None),
        (2, 1, 1, DAY, 3),
        (3, 1, 1, DAY, 3),
        (4, 9, 1, DAY, 4),
    ],
}
CATEGORY_LIST_EXPECTED = {
    categories.normalize_categories: [
        ("warehouses", 1, "ropa", 2),
        ("warehouses", 2, "{ropa", 0),
        ("warehouses", 2, "bano}", 0),
        ("warehouses", 4, "none", 0),
        ("warehouse_lists", 1, "ropa", 2),
        ("warehouse_lists", 1, "baño", 1),
    ],
    categories.category_token: [
        ("warehouses", 1, '["Ropa", " ropa"]', 1, 0),
        ("warehouses", 2, "{Ropa,bano}", 1, 0),
        ("warehouses", 3, "None", 2, 1),
        ("warehouses", 4, "None", 2, 1),
        ("warehouse_lists", 1, "['ROPA, Baño', None]", 1, 0),
        ("warehouse_lists", 2, "[]", 1, 0),
    ],
    categories.category_list_change_impact: [(3, 1, "gained", 6, 1, 1)],
    categories.category_near_misses: [
        ("Ropa", 2, "{ropa", 1, 0),
        ("ROPA", 2, "{ropa", 1, 0),
        ("Ropa ", 1, "ropa", 1, 0),
        ("Ropa ", 2, "{ropa", 1, 0),
        ("Baño", 2, "bano}", 1, 1),
    ],
}

# The training pairs (product, warehouse) are (1, 1) with two receipts, (1, 2), (2, 2) and (3, 2).
TRAINING_TABLES = {
    "products": [(1, "a", "Ropa"), (2, "b", "Hogar"), (3, "c", None), (4, "d", "ROPA")],
    "warehouses": [(1, "Ropa"), (2, "Hogar")],
    "capacities": [(1, 1, 10, None), (1, 4, 10, 1)],
    "inventory": [(1, 4, -1)],
    "sales_history": [(1, 1, 3), (1, 4, 6)],
    "receipts": [
        (1, 1, 1, BEFORE, 1),
        (2, 1, 1, BEFORE, 2),
        (3, 2, 1, BEFORE, 2),
        (4, 1, 1, CUT_OFF, 1),
        (5, 1, 1, CUT_OFF, 2),
        (6, 3, 1, CUT_OFF, 2),
        (7, 4, 1, CUT_OFF, None),
    ],
}
TRAINING_EXPECTED = {
    profiles.feature_drift: [
        (1, "max_units", 1, 1, 0, 10.0, 10.0),
        (1, "min_units", 1, 1, 1, 1.0, 0.0),
        (1, "stock", 1, 1, 1, -1.0, 0.0),
        (1, "units_sold", 1, 1, 0, 6.0, 6.0),
        (1, "category", 1, 1, 1, None, None),
        (1, "accepted_categories", 1, 1, 0, None, None),
    ],
    profiles.label_leak_audit: [
        ("max_units", 2, 0, 4, 1.0),
        ("min_units", 1, 4, 3, 0.75),
        ("stock", 1, 4, 3, 0.75),
        ("units_sold", 2, 0, 4, 1.0),
        ("category", 3, 2, 3, 0.75),
        ("accepted_categories", 2, 0, 4, 1.0),
        ("all", 4, 0, 4, 1.0),
    ],
    # The tie for Ropa resolves to warehouse 1. The null category is unseen in training, so it
    # falls back to the most frequent warehouse, 2.
    evaluation.history_baseline_report: [
        ("1", 1, 2, 1, 0.5, 1.0, 2 / 3),
        ("2", 2, 1, 1, 1.0, 0.5, 2 / 3),
        ("macro", 3, 3, 2, 0.75, 0.75, 2 / 3),
        ("weighted", 3, 3, 2, 5 / 6, 2 / 3, 2 / 3),
    ],
}
CASES = [
    (TIGHT_CAPACITY_TABLES, TIGHT_CAPACITY_EXPECTED),
    (DIRTY_DATA_TABLES, DIRTY_DATA_EXPECTED),
    (CATEGORY_LIST_TABLES, CATEGORY_LIST_EXPECTED),
    (TRAINING_TABLES, TRAINING_EXPECTED),
]


@pytest.mark.parametrize(
    ("tables", "query", "expected"),
    [
        pytest.param(tables, query, expected, id=query.__name__)
        for tables, expected_by_query in CASES
        for query, expected in expected_by_query.items()
    ],
)
def test_report_returns_expected_rows(spark, tmp_path, tables, query, expected):
    assert_rows_equal(query(spark, write_tables(tmp_path, **tables)), expected)
