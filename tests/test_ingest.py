"""Tests for ingesting documents from a table and from a directory. All documents are synthetic."""

import logging

import pytest
from pyspark.errors import AnalysisException
from stowline.operators.documents import judge
from stowline.operators.sizing import local_frame
from stowline.plans.booking import ingest_receipts
from stowline.plans.documents import ingest_summary
from stowline.sources.schemas import SCHEMAS
from tests.support import read_table, receipt_text

EXPECTED_PARSE_RESULTS = {
    receipt_text(): ("accepted", 10),
    receipt_text(quantity="1,500"): ("accepted", 1),
    receipt_text(quantity="12.7"): ("accepted", 12),
    receipt_text(quantity="\u00a0007"): ("accepted", 7),
    receipt_text(quantity="x\nCantidad: 7\nCantidad: 8"): ("accepted", 7),
    receipt_text(quantity=2**63 - 1): ("accepted", 2**63 - 1),
    receipt_text(day="29-02-2024"): ("accepted", 10),
    receipt_text().replace("\n", "\r\n"): ("accepted", 10),
    None: ("unreadable", None),
    "": ("incomplete", None),
    receipt_text(quantity=0): ("incomplete", None),
    receipt_text(quantity=-5): ("incomplete", None),
    receipt_text(quantity=2**63): ("incomplete", None),
    receipt_text(day="2024-03-05"): ("incomplete", None),
    receipt_text().replace("Producto", "producto"): ("incomplete", None),
    receipt_text(name=""): ("unknown_product", None),
    receipt_text(name="botas", day="31-02-2024"): ("unknown_product", None),
    receipt_text(name="Cable"): ("ambiguous_product", None),
    receipt_text(name="Cero", day="31-02-2024"): ("invalid_product_id", None),
    receipt_text(day="29-02-1900"): ("invalid_date", None),
    receipt_text(day="01-01-0000"): ("invalid_date", None),
}


def test_first_matching_status_takes_precedence(spark, odd):
    texts_df = local_frame(
        spark,
        [(text, text) for text in EXPECTED_PARSE_RESULTS],
        SCHEMAS["receipt_texts"],
    )
    results = judge(texts_df, odd.products).collect()
    assert {
        row.path: (row.status, row.quantity) for row in results
    } == EXPECTED_PARSE_RESULTS


def test_missing_table_raises_analysis_exception(spark, tmp_path):
    with pytest.raises(AnalysisException):
        ingest_receipts(spark, str(tmp_path))
