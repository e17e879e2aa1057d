"""Test that the approximate profiles stay within their error bounds."""

import bisect
import random
import shutil
from collections import Counter, defaultdict

import pytest

from stowline.model.features import NUMERIC_FEATURES
from stowline.plans import profiles
from stowline.plans.common_sql import VIEWS
from tests.support import DAY, append_rows, read_table, fetch_sql_rows, write_tables


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write a single-warehouse dataset with more products than any sketch can track exactly."""
    rng = random.Random(2)
    product_ids = range(60_000)
    heavy_hitters = [-1] * 1000 + [-2] * 499 + [-3] * 38_501
    sold_product_ids = rng.sample([*product_ids, *heavy_hitters], k=100_000)
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        warehouses=[(1, "Ropa")],
        products=[(product_id, None, "Ropa") for product_id in product_ids],
        inventory=[
            (1, product_id, int(rng.paretovariate(1) * 1000))
            for product_id in product_ids
        ],
        sales_history=[
            (1, product_id, rng.randrange(10**6)) for product_id in sold_product_ids
        ],
        receipts=[(n, n + 20_000, 1, DAY, 1) for n in product_ids],
    )


@pytest.fixture(params=["medium_dir", "odd_dir", "wide_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    values = defaultdict(list)
    features_sql = (
        f"{VIEWS} SELECT warehouse_id, {', '.join(NUMERIC_FEATURES)} FROM filled"
    )
    for warehouse_id, *feature_values in fetch_sql_rows(data_dir, features_sql):
        for name, feature_value in zip(NUMERIC_FEATURES, feature_values, strict=True):
            values[warehouse_id, name].append(feature_value)
    rows = profiles.approx_feature_quantiles(spark, data_dir).collect()

    expected = [
        (*key, percent) for key in values for percent in [5, 25, 50, 75, 95, 99]
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    for warehouse_id, name, percent, count, value in rows:
        sorted_values = sorted(values[warehouse_id, name])
        min_rank = bisect.bisect_left(sorted_values, value) + 1
        max_rank = bisect.bisect_right(sorted_values, value)
        tolerance = 0.005 * count + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= percent * count / 100 <= max_rank + tolerance


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts_sql = """
        SELECT warehouse_id, count(*) FILTER (sold), count(*) FILTER (NOT sold),
               count(DISTINCT product_id) FILTER (sold),
               count(DISTINCT product_id) FILTER (NOT sold), count(DISTINCT product_id)
        FROM warehouses LEFT JOIN (
            SELECT warehouse_id, product_id, true AS sold FROM sales_history
            UNION ALL SELECT warehouse_id, product_id, false FROM receipts
        ) USING (warehouse_id)
        GROUP BY warehouse_id ORDER BY warehouse_id
    """
    rows = sorted(profiles.approx_distinct_products(spark, data_dir).collect())
    for row, expected in zip(
        rows, fetch_sql_rows(data_dir, exact_counts_sql), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05)


def test_distinct_counts_ignore_duplicates_and_row_order(spark, wide_dir, tmp_path):
    duplicated_dir = shutil.copytree(wide_dir, str(tmp_path / "copy"))
    for table in ["sales_history", "receipts"]:
        append_rows(duplicated_dir, table, reversed(read_table(wide_dir, table)))
    original, duplicated = (
        profiles.approx_distinct_products(spark, d).first()
        for d in (wide_dir, duplicated_dir)
    )
    assert original[3:] == duplicated[3:]


def test_top_sellers_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    sales = [
        row[:2] for row in read_table(data_dir, "sales_history") if None not in row[:2]
    ]
    pair_counts = Counter(sales)
    warehouse_counts = Counter(warehouse_id for warehouse_id, _ in sales)
    top_sellers = {
        row[:2]: row for row in profiles.approx_top_sellers(spark, data_dir).collect()
    }

    heavy_hitters = {
        pair
        for pair, count in pair_counts.items()
        if count >= 0.01 * warehouse_counts[pair[0]]
    }
    assert heavy_hitters <= top_sellers.keys()
    for pair, row in top_sellers.items():
        assert row.warehouse_rows == warehouse_counts[row.warehouse_id]
        assert pair_counts[pair] >= 0.005 * row.warehouse_rows
        assert abs(row.estimated_rows - pair_counts[pair]) <= 0.005 * row.warehouse_rows
