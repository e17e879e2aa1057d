"""Tests for the ranker trained on chosen versus non-chosen warehouses."""

import logging
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, isnull

from stowline.jobs.rank import train_and_rank
from stowline.model.ranker import ChoiceRanker, NoExamplesError
from stowline.plans.common_sql import VIEWS
from stowline.plans.evaluation import CUT_OFF, train_choice_ranker
from stowline.sources.tables import Tables
from tests.support import DAY, assert_rows_equal, fetch_sql_rows, write_tables

CHOICE_OPTIONS_SQL = f"""{VIEWS}
SELECT receipt_id, c.warehouse_id, c.warehouse_id = r.warehouse_id, product_id
FROM receipts r JOIN catalogue_pairs c USING (product_id)
WHERE (r.warehouse_id IS NULL OR received_on >= '{CUT_OFF}')
  AND CASE WHEN max_units > 0 THEN (stock + quantity) / max_units <= 0.95 ELSE quantity <= 0 END
"""
RECEIPTS_BEFORE_CUT_OFF_SQL = (
    f"SELECT product_id, warehouse_id FROM receipts WHERE received_on < '{CUT_OFF}'"
)


def test_ranks_all_eligible_warehouses_comparably_to_frequency_baseline(
    spark, medium_dir, caplog
):
    with caplog.at_level(logging.INFO, "stowline"):
        rows = train_choice_ranker(spark, medium_dir).collect()
    options = fetch_sql_rows(medium_dir, CHOICE_OPTIONS_SQL)
    counts = Counter(fetch_sql_rows(medium_dir, RECEIPTS_BEFORE_CUT_OFF_SQL))
    assert_rows_equal(
        [(*row[:2], row.is_actual) for row in rows], [option[:3] for option in options]
    )

    ranks_by_receipt = defaultdict(list)
    baseline = defaultdict(list)
    for row in sorted(rows, key=lambda row: (-row.score, row.warehouse_id)):
        ranks_by_receipt[row.receipt_id].append(row.choice)
    assert all(
        ranks == list(range(1, len(ranks) + 1)) for ranks in ranks_by_receipt.values()
    )
    for receipt_id, warehouse_id, is_actual, product_id in options:
        baseline[receipt_id].append(
            (-counts[product_id, warehouse_id], warehouse_id, is_actual)
        )
    hits = [row.choice == 1 for row in rows if row.is_actual]
    assert sum(hits) >= sum(
        bool(min(candidates)[2]) for candidates in baseline.values()
    ) - 0.01 * len(hits)
    assert f"{sum(hits) / len(hits):.1%} of {len(hits)} later receipts" in caplog.text


def test_scores_are_independent_of_later_placements_and_partitioning(
    spark, odd, configure
):
    first_run = train_choice_ranker(spark, odd).drop("is_actual").collect()
    is_held_out = isnull("received_on") | (col("received_on") >= CUT_OFF)
    shifted_warehouse_id = col("warehouse_id") + is_held_out.cast("long")
    configure({"spark.sql.shuffle.partitions": "3"})
    modified_tables = odd.replace(
        receipts=odd.receipts.withColumn("warehouse_id", shifted_warehouse_id)
    )
    assert sorted(
        train_choice_ranker(spark, modified_tables).drop("is_actual").collect()
    ) == sorted(first_run)


@pytest.mark.parametrize(("days_apart", "learnt"), [(0, False), (1, True)])
def test_history_includes_only_receipts_from_earlier_days(
    spark, tmp_path, days_apart, learnt
):
    days = DAY, DAY + timedelta(days_apart)
    data_dir = write_tables(
        tmp_path,
        products=[(i, None, "Ropa") for i in range(10)],
        warehouses=[(0, "Ropa"), (1, "Ropa")],
        receipts=[(n, n % 10, 1, days[n // 10], n % 2) for n in range(20)],
    )
    weights = ChoiceRanker.fit(Tables.parquet(spark, data_dir), CUT_OFF).weights
    assert (weights["product_choices"] > 0) == learnt


def test_nothing_is_saved_without_examples(odd, tmp_path):
    undated_tables = odd.replace(receipts=odd.receipts.where("received_on IS NULL"))
    with pytest.raises(NoExamplesError):
        train_and_rank(undated_tables, str(tmp_path), CUT_OFF)
    assert not any(tmp_path.iterdir())


def test_fit_does_not_shuffle_product_day_warehouse_cross_product(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_products = 100
    num_days = 50
    num_warehouses = 30
    data_dir = write_tables(
        tmp_path,
        products=[(i, None, "Ropa") for i in range(num_products)],
        warehouses=[(i, "Ropa") for i in range(num_warehouses)],
        receipts=[
            (
                n,
                n % num_products,
                1,
                CUT_OFF - timedelta(1 + n // num_products),
                n % num_warehouses,
            )
            for n in range(num_products * num_days)
        ],
    )
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_shuffle_write_bytes()
    ChoiceRanker.fit(Tables.parquet(spark, data_dir), CUT_OFF)
    assert (
        get_shuffle_write_bytes() - bytes_before
        < 8 * num_products * num_days * num_warehouses
    )
