"""Test the category and capacity rules against hand-computed results."""

from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql.functions import col

from stowline.functions import capacity
from stowline.functions.categories import category_tokens, format_list_as_text
from stowline.functions.numbers import exact_sum
from stowline.model.features import build_candidate_rows, build_training_rows
from stowline.operators import placement
from stowline.operators.sizing import local_frame
from stowline.plans.features import feature_matrix, fit_preprocessor, training_set
from stowline.plans.profiles import training_sales_skew
from stowline.sources.tables import Tables
from tests.support import DAY, assert_rows_equal, write_tables

PLACED_RECEIPTS = [
    (1, 1, 5, 1),
    (2, 1, 7, 1),
    (3, 1, 9, 2),
    (4, 2, 4, 10),
    (5, 2, 2, 2),
]
EXPECTED_DECISIONS = {
    (6, 1, 10): ("assigned", 1),
    (7, 1, 11): ("assigned", 2),
    (8, 2, 20): ("no_capacity", None),
    (9, 3, 1): ("no_accepting_warehouse", None),
    (10, 4, 1): ("no_category", None),
    (11, 1, 10): ("assigned", 1),
    (12, 2, 0): ("assigned", 10),
    (13, 99, 1): ("no_category", None),
    (14, 1, None): ("invalid_quantity", None),
    (15, 3, None): ("no_accepting_warehouse", None),
    (16, None, 1): ("no_category", None),
    (17, 1, 2**63 - 1): ("no_capacity", None),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    receipts = PLACED_RECEIPTS + [(*receipt, None) for receipt in EXPECTED_DECISIONS]
    data_dir = write_tables(
        tmp_path_factory.mktemp("rules"),
        products=[
            (1, "a", "Calzado"),
            (2, "b", "Juguetes"),
            (3, "c", "Hogar"),
            (4, "d", None),
        ],
        warehouses=[
            (1, '["Calzado"]'),
            (2, " calzado ,JUGUETES,"),
            (10, "['Juguetes']"),
            (11, None),
        ],
        warehouse_lists=[
            (1, ["Calzado"]),
            (2, ["calzado", "JUGUETES"]),
            (10, ["Juguetes", None]),
        ],
        capacities=[(1, 1, 100, 10), (1, 1, 90, None), (2, 1, 200, 20), (2, 2, 20, 0)],
        inventory=[(1, 1, 85), (1, 1, 85), (2, 1, 50), (2, 2, 5)],
        sales_history=[(1, 1, 3), (1, 1, 4), (2, 2, 6)],
        receipts=[(*receipt, DAY, warehouse_id) for *receipt, warehouse_id in receipts],
    )
    return Tables.parquet(spark, data_dir)


def get_placement_decisions(tables, scores, **options):
    pending_df = placement.filter_pending(tables.receipts)
    scores_df = local_frame(
        tables.spark, scores.items(), "warehouse_id long, score double"
    )
    scored_df = placement.build_candidates(tables, pending_df).join(
        scores_df, "warehouse_id"
    )
    decisions = placement.decide_placements(
        pending_df, tables, scored_df, **options
    ).collect()
    return {
        (r.receipt_id, r.product_id, r.quantity): (r.status, r.warehouse_id)
        for r in decisions
    }


@pytest.mark.parametrize("master", ["warehouses", "warehouse_lists"])
def test_assigns_best_warehouse_with_capacity_or_rejection_reason(tables, master):
    assert (
        get_placement_decisions(
            tables.replace(warehouses=tables[master]), {1: 0.6, 2: 0.3, 10: 0.9}
        )
        == EXPECTED_DECISIONS
    )


def test_zero_score_is_eligible_and_ties_resolve_to_lowest_id(tables):
    decisions = get_placement_decisions(tables, {1: 0.0, 2: 0.0, 10: 0.0})
    assert (decisions[6, 1, 10], decisions[12, 2, 0]) == (
        ("assigned", 1),
        ("assigned", 2),
    )


def test_occupancy_limit_is_configurable(tables):
    assert get_placement_decisions(tables, {1: 0.6, 2: 0.3, 10: 0.9}, percent=96)[
        7, 1, 11
    ] == ("assigned", 1)


def test_training_counts_sales_once_per_receipt_but_scoring_does_not(tables):
    columns = [
        "product_id",
        "warehouse_id",
        "max_units",
        "min_units",
        "stock",
        "units_sold",
    ]
    common_rows = [(1, 2, 200, 20, 50, 0), (2, 2, 20, 0, 5, 6)]
    null_capacity_row = (2, 10, None, None, 0, 0)
    assert_rows_equal(
        build_training_rows(tables).select(columns),
        [(1, 1, 100, 10, 85, 14), *common_rows, null_capacity_row],
    )
    uninflated_rows = [(1, 1, 100, 10, 85, 7), *common_rows]
    assert_rows_equal(
        build_training_rows(tables, plain_sales=True).select(columns),
        [*uninflated_rows, null_capacity_row],
    )
    assert_rows_equal(
        build_candidate_rows(tables, None).select(columns),
        [*uninflated_rows, (2, 10, 0, 0, 0, 0)],
    )


def test_inflated_sales_beyond_64_bits_stay_exact_and_scale_to_distinct_values(
    spark, tmp_path, caplog
):
    data_dir = write_tables(
        tmp_path,
        products=[(1, "a", "Ropa")],
        warehouses=[(1, "Ropa"), (2, "Ropa"), (3, "Ropa")],
        sales_history=[(1, 1, 2**62), (2, 1, -(2**62)), *[(3, 1, 2**62)] * 3],
        receipts=[
            (receipt_id, 1, 1, DAY, 1 + receipt_id % 3) for receipt_id in range(9)
        ],
    )
    sales_df = training_set(spark, data_dir).select("warehouse_id", "units_sold")
    assert sorted(sales_df.collect()) == [
        (1, 3 * 2**62),
        (2, -3 * 2**62),
        (3, 9 * 2**62),
    ]
    scaled_df = feature_matrix(spark, data_dir).select(
        "warehouse_id", "units_sold_scaled"
    )
    assert_rows_equal(scaled_df, [(1, 0.5), (2, 0.0), (3, 1.0)])
    skew_df = training_sales_skew(spark, data_dir)
    assert_rows_equal(skew_df.select("training_units", "inflation"), [(None, 3.0)] * 3)
    assert fit_preprocessor(spark, data_dir).collect()[3].max_value is None
    assert "1 values of max_value do not fit in 64 bits" in caplog.text


def test_sums_are_exact_over_full_64_bit_range(spark):
    values = [-(2**63), -(2**42) - 1, -7, 0, None, 2**21, 2**63 - 1]
    groups = list(product(values, repeat=3))
    rows = [(key, units) for key, group in enumerate(groups) for units in group]
    sales_df = local_frame(spark, rows, "key int, units long")
    totals_df = sales_df.groupBy("key").agg(exact_sum("units"))
    assert dict(totals_df.collect()) == dict(
        enumerate(sum(filter(None, group)) for group in groups)
    )


def test_category_lists_are_tokenized_without_parsing(spark):
    expected = {
        '["Calzado", "Ropa"]': ["calzado", "ropa"],
        "\u00a0calzado\t,BAÑO,,Calzado": ["calzado", "baño"],
        "['Men\\'s', 'Línea  Blanca']": ["men\\s", "línea  blanca"],
        "{Calzado,Ropa}": ["{calzado", "ropa}"],
        "[]": [],
        None: [],
    }
    df = local_frame(spark, [(text,) for text in expected], "listed string")
    assert (
        dict(df.select("listed", category_tokens(col("listed"))).collect()) == expected
    )


def test_array_is_formatted_like_python_list(spark):
    lists = [
        ["a", None, "b"],
        [],
        [""],
        ["None"],
        ["it's"],
        ['a"b'],
        ["'\""],
        ["a\\"],
        ["a', 'b"],
    ]
    df = local_frame(spark, [(items,) for items in lists], "items array<string>")
    assert [
        text for (text,) in df.select(format_list_as_text(col("items"))).collect()
    ] == [str(items) for items in lists]


def test_capacity_arithmetic_is_exact_over_full_64_bit_range(spark):
    values = [-(2**63), -7, 0, 1, 19, 20, 21, 95, 100, 2**62 + 1, 2**63 - 1]
    cases_df = local_frame(
        spark, product(values, repeat=3), "max_units long, stock long, units long"
    )
    columns = [col(name) for name in cases_df.columns]
    result_df = cases_df.select(
        "*",
        col("units") <= capacity.available_capacity(*columns[:2]),
        capacity.required_capacity(*columns[1:]),
        *capacity.capacity_rule_violations(*columns).values(),
    )
    for (
        max_units,
        stock,
        units,
        fits,
        required_capacity,
        *violations,
    ) in result_df.collect():
        assert violations == [
            max_units > 0 and Fraction(stock + units, max_units) > Fraction(95, 100),
            max_units > 0 and max_units - stock < units,
            max_units <= 0 < units,
        ]
        assert fits == (not any(violations))
        assert required_capacity == max(-((stock + units) * 100 // -95), 1)
