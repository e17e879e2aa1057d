"""DuckDB SQL reference queries for the ``booking`` plans."""

from stowline.plans.common_sql import VIEWS

RECEIPTS_AFTER_APPEND = f"""{VIEWS}
SELECT *, NULL AS path FROM receipts
UNION ALL
SELECT (SELECT coalesce(max(receipt_id), 0) FROM receipts) + row_number() OVER (ORDER BY path),
       product_id, quantity, received_on, NULL, path
FROM accepted_documents
"""

RECEIPTS_AFTER_UPDATES = f"{VIEWS} SELECT * FROM updated_receipts"

POSTED_STOCK = f"""{VIEWS},
moves AS (
    SELECT r.product_id, r.quantity, r.warehouse_id AS former_id, u.warehouse_id
    FROM receipts r JOIN updated_receipts u USING (receipt_id)
    WHERE changed AND r.quantity IS NOT NULL
),
entries AS (
    SELECT warehouse_id, product_id, quantity AS held, 0 AS entering, 0 AS leaving FROM inventory
    UNION ALL SELECT warehouse_id, product_id, NULL, quantity, 0 FROM moves
    UNION ALL SELECT former_id, product_id, NULL, 0, quantity FROM moves
)
SELECT warehouse_id, product_id, coalesce(max(held), 0) AS stock_before,
       sum(entering)::DECIMAL(38, 0) AS units_in, sum(leaving)::DECIMAL(38, 0) AS units_out,
       stock_before + units_in - units_out AS stock_after
FROM entries
WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY warehouse_id, product_id
"""
