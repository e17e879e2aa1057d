"""Test that regular keys are shuffled once and the separate hot-key path gives the same results."""

import datetime
import random

import pytest
from pyspark.sql.functions import col, lit, when

from stowline.operators.skew import has_hot_key
from stowline.plans import audits, audits_sql, streams, streams_sql
from tests.support import (
    DAY,
    assert_matches_sql,
    assert_rows_equal,
    measure_shuffle_bytes,
    write_tables,
)

NUM_ROWS = 20_000


@pytest.fixture(autouse=True)
def nothing_is_broadcast(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory):
    """Write a dataset with receipts uniformly distributed across products."""
    rng = random.Random(0)
    return write_tables(
        tmp_path_factory.mktemp("even"),
        products=[(n, f"p{n}", "Ropa") for n in range(2000)],
        receipts=[
            (n, rng.randrange(2000), rng.randrange(200), DAY, n % 5)
            for n in range(NUM_ROWS)
        ],
    )


@pytest.mark.parametrize("frequent", [7, None])
def test_detects_hot_key_with_few_false_positives(spark, frequent):
    key = when(col("id") % 5 == 0, lit(frequent)).otherwise(col("id"))
    df = spark.range(NUM_ROWS).select(key.alias("key"))
    is_hot = has_hot_key(df, ["key"])
    regular_keys = [row.key for row in df.where(~is_hot).collect()]
    assert frequent not in regular_keys
    assert 0.79 * NUM_ROWS < len(regular_keys) == NUM_ROWS - df.where(is_hot).count()


@pytest.mark.parametrize("size", [0, 3, 10**6])
def test_uniform_distribution_has_no_hot_keys(spark, size):
    df = spark.range(size)
    assert df.where(has_hot_key(df, ["id"])).isEmpty()


def test_duplicate_detection_shuffles_each_receipt_once(spark, even_dir):
    def run_query() -> None:
        duplicates_df = audits.duplicate_receipts(spark, even_dir)
        assert_matches_sql(duplicates_df, even_dir, audits_sql.DUPLICATE_BOOKINGS)

    assert measure_shuffle_bytes(spark, run_query) < 25 * NUM_ROWS


@pytest.mark.parametrize("more_copies", [0, 3000])
def test_duplicate_detection_handles_nulls_and_duplicate_ids(
    spark, tmp_path, more_copies
):
    extra_ids = range(100, 100 + more_copies)
    assignments = [
        (12, 2),
        (None, 3),
        (10, 1),
        (10, 1),
        (11, None),
        (12, 2),
        *((n, 1) for n in extra_ids),
    ]
    incomplete_deliveries = [(None, 5, DAY), (1, None, DAY), (1, 5, None)] * 2
    receipts = [
        *(
            (receipt_id, 1, 5, DAY, warehouse_id)
            for receipt_id, warehouse_id in assignments
        ),
        *((20 + n, *delivery, 1) for n, delivery in enumerate(incomplete_deliveries)),
        *[(30, 2, 5, DAY, None), (31, 2, 5, DAY, 1), (32, 2, 5, DAY, 2)],
        *[(40, 3, 5, DAY, 1), (None, 4, 5, DAY, 1)] * 2,
    ]
    expected = [
        (11, 1, 5, DAY, 10, 1, False),
        (12, 1, 5, DAY, 10, 2, True),
        (12, 1, 5, DAY, 10, 3, True),
        *(
            (n, 1, 5, DAY, 10, copy_number, False)
            for copy_number, n in enumerate(extra_ids, start=4)
        ),
        (31, 2, 5, DAY, 30, 1, False),
        (32, 2, 5, DAY, 30, 2, False),
    ]
    data_dir = write_tables(tmp_path, receipts=receipts)
    assert_rows_equal(audits.duplicate_receipts(spark, data_dir), expected)


def test_daily_intake_shuffles_each_receipt_once(spark, tmp_path):
    rng = random.Random(0)
    days = [DAY + datetime.timedelta(n) for n in range(60)]
    data_dir = write_tables(
        tmp_path,
        products=[(n, f"p{n}", rng.choice(["Ropa", "Bazar"])) for n in range(2000)],
        receipts=[
            (n, rng.randrange(2000), n % 200, rng.choice(days), n % 5)
            for n in range(NUM_ROWS)
        ],
    )

    def run_query() -> None:
        intake_df = streams.stream_daily_intake(spark, data_dir)
        assert_matches_sql(intake_df, data_dir, streams_sql.DAILY_INTAKE)

    assert measure_shuffle_bytes(spark, run_query) < 25 * NUM_ROWS


def test_daily_intake_pre_aggregates_when_all_products_have_many_receipts_per_day(
    spark, even_dir
):
    def run_query() -> None:
        intake_df = streams.stream_daily_intake(spark, even_dir)
        assert_matches_sql(intake_df, even_dir, streams_sql.DAILY_INTAKE)

    assert measure_shuffle_bytes(spark, run_query) < 7 * NUM_ROWS


@pytest.mark.parametrize("times", [1, 1500])
def test_daily_intake_handles_nulls_and_duplicate_ids(spark, tmp_path, times):
    products = [(1, "Ropa"), (1, "ROPA"), (2, None), (3, "ropa"), (None, "Bazar")]
    receipts = [(1, 5, DAY, None), (1, 9, None, 1), (2, None, DAY, 1), (8, -2, DAY, 1)]
    receipts = [*receipts, (None, 3, DAY, None)] * times + [
        (3, 7, DAY, 1),
        (9, None, DAY, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        products=[(product_id, "Botas", category) for product_id, category in products],
        receipts=[(n % 3, *receipt) for n, receipt in enumerate(receipts)],
    )
    expected = [
        (DAY, "ropa", 2 * times + 1, 2 * times, 10 * times + 7),
        (DAY, "", 3 * times + 1, times, times),
    ]
    assert_rows_equal(streams.stream_daily_intake(spark, data_dir), expected)
