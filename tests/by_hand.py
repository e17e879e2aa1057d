"""Naive row-by-row Python reference implementations of the jobs that cannot be expressed in SQL."""

import datetime
import re
from collections import defaultdict

from pyspark.ml.linalg import Vectors
from stowline.model.forest import PlacementModel
from stowline.plans.common_sql import VIEWS
from tests.support import read_table, fetch_sql_rows


def expected_document_result(text: str | None, products: list[tuple]) -> tuple:
    """Return a document's expected status, product id, quantity and received date."""

    def reject(status: str) -> tuple:
        return status, None, None, None

    if text is None:
        return reject("unreadable")
    patterns = [
        r"Producto:\s*(.+)",
        r"Cantidad:\s*(\d+)",
        r"Fecha de Ingreso:\s*(\d\d-\d\d-\d{4})",
    ]
    name, quantity_str, date_str = (
        (re.findall(pattern, text) or [""])[0].strip() for pattern in patterns
    )
    if not (name and date_str and 0 < int(quantity_str or 0) < 2**63):
        return reject("incomplete")
    match [
        product_id for product_id, product_name, _ in products if product_name == name
    ]:
        case []:
            return reject("unknown_product")
        case [0]:
            return reject("invalid_product_id")
        case [product_id]:
            try:
                received_on = datetime.date(*map(int, reversed(date_str.split("-"))))
            except ValueError:
                return reject("invalid_date")
            return "accepted", product_id, int(quantity_str), received_on
    return reject("ambiguous_product")


def expected_scores(
    data_dir: str, model: PlacementModel
) -> dict[tuple[int, int], float]:
    """Score every candidate pair in the catalogue, building the feature vectors without Spark."""
    columns = [
        "category",
        "accepted_categories",
        "max_units",
        "min_units",
        "stock",
        "units_sold",
    ]
    classes = [label.warehouse_id for label in model.labels.entries]
    scores = {}
    for product_id, warehouse_id, *values in fetch_sql_rows(
        data_dir, f"{VIEWS} FROM catalogue_pairs"
    ):
        row = dict(zip(columns, values, strict=True))
        vector = [
            (
                float(row[f.source] == f.value)
                if f.min_value is None
                else (row[f.source] - f.min_value) / (f.max_value - f.min_value or 1)
            )
            for f in model.preprocessor.features
        ]
        probabilities = model.forest.predictProbability(Vectors.dense(vector))
        scores[product_id, warehouse_id] = float(
            dict(zip(classes, probabilities)).get(warehouse_id, 0)
        )
    return scores


def expected_decisions(
    data_dir: str, scores: dict[tuple[int, int], float]
) -> dict[int, tuple]:
    """Return each pending receipt's expected status, warehouse and score for the given scores."""
    options = defaultdict(list)
    candidates_sql = f"{VIEWS} SELECT receipt_id, product_id, warehouse_id FROM candidates WHERE fits"
    for receipt_id, product_id, warehouse_id in sorted(
        fetch_sql_rows(data_dir, candidates_sql)
    ):
        options[receipt_id].append((warehouse_id, scores[product_id, warehouse_id]))
    return {
        receipt_id: (
            status,
            *max(options[receipt_id], key=lambda o: o[1], default=(None, None)),
        )
        for receipt_id, status in fetch_sql_rows(data_dir, f"{VIEWS} FROM statuses")
    }


def expected_history_scores(data_dir: str) -> dict[tuple[int, int], float]:
    shares_sql = f"""{VIEWS}
        SELECT product_id, warehouse_id, coalesce(share, 0)
        FROM accepting LEFT JOIN shares USING (category, warehouse_id)
    """
    return {row[:2]: row[2] for row in fetch_sql_rows(data_dir, shares_sql)}


def expected_reservations(
    data_dir: str, scores: dict[tuple[int, int], float] | None = None
) -> list[tuple]:
    """Process pending receipts in id order and return each one's status, warehouse and resulting stock."""
    scores, options = scores or expected_history_scores(data_dir), defaultdict(list)
    columns = "receipt_id, product_id, warehouse_id, quantity, max_units, stock"
    candidates = fetch_sql_rows(data_dir, f"{VIEWS} SELECT {columns} FROM candidates")
    for receipt_id, *option in sorted(
        candidates, key=lambda row: (-scores[row[1:3]], row[2])
    ):
        options[receipt_id].append(option)
    reserved_units, results = defaultdict(int), []
    for receipt_id, status in sorted(
        fetch_sql_rows(data_dir, f"{VIEWS} FROM statuses")
    ):
        outcome = "no_capacity" if status == "assigned" else status, None, None
        for product_id, warehouse_id, quantity, max_units, stock in options[receipt_id]:
            stock_after = stock + reserved_units[product_id, warehouse_id] + quantity
            if stock_after / max_units <= 0.95 if max_units > 0 else quantity <= 0:
                reserved_units[product_id, warehouse_id] += quantity
                outcome = "assigned", warehouse_id, stock_after
                break
        results.append((receipt_id, *outcome))
    return results
