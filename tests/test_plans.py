"""Tests that physical plans scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import DataFrame

from stowline.operators.joins import join_skewed
from stowline.plans import (
    audits,
    capacity,
    documents,
    features,
    placement,
    placement_sql,
)
from tests.support import (
    DAY,
    NOON,
    append_rows,
    assert_matches_sql,
    receipt_text,
    write_tables,
)

HOT_KEY = 1

# These settings make Spark plan a few thousand rows the same way it would plan terabytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write tables where a third of receipts, documents, files and product names share a hot key."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("skewed"), warehouses=[(1, "Ropa"), (2, "Ropa")]
    )
    for batch in range(4):
        keys = {
            n: HOT_KEY if n % 3 == 0 else n
            for n in range(batch * 3000, (batch + 1) * 3000)
        }.items()
        append_rows(data_dir, "products", [(n, f"p{key}", "Ropa") for n, key in keys])
        append_rows(data_dir, "capacities", [(1, n, 100, 1) for n, _ in keys])
        append_rows(
            data_dir, "receipts", [(n, key, n, DAY, n % 2 or None) for n, key in keys]
        )
        append_rows(
            data_dir,
            "receipt_texts",
            [(f"{n}", receipt_text(f"p{key}")) for n, key in keys],
        )
        append_rows(
            data_dir,
            "receipt_files",
            [(f"{n}.pdf", NOON, b"%d" % key) for n, key in keys],
        )
    return data_dir


def get_physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_broadcast_keys(plan: str) -> set[str]:
    """Return the broadcast-side join keys. A key filter has a fixed size and joins on ``word``."""
    return set(re.findall(r"BroadcastHashJoin \[.*?\], \[(.*?)#\d+L?\]", plan))


@pytest.mark.parametrize(
    "query",
    [
        placement.best_warehouse_by_history,
        placement.capacity_check,
        placement.unplaceable_receipts,
        capacity.capacity_shortfall,
        documents.document_reconciliation,
        documents.resent_documents,
        audits.unreachable_products,
    ],
)
def test_uses_skew_join_and_broadcasts_only_bounded_tables(
    spark, skewed_dir, configure, query
):
    configure(LARGE_TABLE_CONF)
    df = query(spark, skewed_dir)
    df.collect()
    plan = get_physical_plan(df)
    assert "skew=true" in plan
    assert not any(
        node in plan for node in ["NestedLoop", "CartesianProduct", "SinglePartition"]
    )
    assert get_broadcast_keys(plan) <= {"token", "warehouse_id", "word"}


def test_master_table_above_broadcast_threshold_is_shuffled(
    spark, odd_dir, configure, monkeypatch
):
    configure(LARGE_TABLE_CONF)
    monkeypatch.setattr("stowline.operators.sizing._BROADCAST_BYTES", 0)
    df = placement.best_warehouse_by_history(spark, odd_dir)
    assert_matches_sql(df, odd_dir, placement_sql.BEST_BY_HISTORY)
    assert get_broadcast_keys(get_physical_plan(df)) == {"word"}


def test_pdf_udf_is_evaluated_once_when_filtered(spark, odd_dir):
    texts_df = documents.pdf_first_page_text(spark, odd_dir).where(
        "readable AND text <> ''"
    )
    assert get_physical_plan(texts_df).count("ArrowEvalPython") == 1


def test_features_scan_sales_once_and_prune_receipt_scans(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(features.candidate_features(spark, odd_dir))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum("sales_history" in scan for scan in scans) == 1 and "Python" not in plan
    for receipts_scan in (scan for scan in scans if "receipts.parquet" in scan):
        assert "[IsNull(warehouse_id)" in receipts_scan
        assert (
            "ReadSchema: struct<product_id:bigint,warehouse_id:bigint>" in receipts_scan
        )


def test_join_skewed_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        join_skewed(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")
