"""DuckDB SQL reference queries for the ``audits`` plans."""

from stowline.plans.common_sql import WHITESPACE_PATTERN, VIEWS

DUPLICATE_PAIRS = """
SELECT table_name, warehouse_id, product_id, count(*) AS row_count,
       count(DISTINCT figures) AS version_count,
       min(figures[1]) AS low_units, max(figures[1]) AS high_units
FROM (
    SELECT 'capacities' AS table_name, warehouse_id, product_id, [max_units, min_units] AS figures
    FROM capacities
    UNION ALL
    SELECT 'inventory', warehouse_id, product_id, [quantity] FROM inventory
)
WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY table_name, warehouse_id, product_id
HAVING count(*) > 1
"""

DANGLING_IDS = """
WITH facts AS (
    SELECT 'receipts' AS table_name, product_id, warehouse_id, quantity FROM receipts
    UNION ALL SELECT 'capacities', product_id, warehouse_id, max_units FROM capacities
    UNION ALL SELECT 'inventory', product_id, warehouse_id, quantity FROM inventory
    UNION ALL SELECT 'sales_history', product_id, warehouse_id, quantity FROM sales_history
)
SELECT table_name, column_name, missing_id, count(*) AS row_count,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM (
    SELECT *, 'product_id' AS column_name, product_id AS missing_id
    FROM facts ANTI JOIN products USING (product_id)
    UNION ALL
    SELECT *, 'warehouse_id', warehouse_id FROM facts ANTI JOIN warehouses USING (warehouse_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
"""

DUPLICATE_BOOKINGS = """
SELECT receipt_id, product_id, quantity, received_on,
       first_value(receipt_id) OVER alike AS original_receipt_id,
       row_number() OVER alike - 1 AS copy_number,
       coalesce(warehouse_id <> first_value(warehouse_id) OVER alike, false) AS other_warehouse
FROM receipts
WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND received_on IS NOT NULL
WINDOW alike AS (PARTITION BY product_id, quantity, received_on ORDER BY receipt_id)
QUALIFY copy_number > 0
"""

UNBOOKABLE_PRODUCTS = rf"""
WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM products o WHERE o.name = p.name AND o.product_id <> p.product_id)
               AS namesakes,
           (SELECT count(*) FROM receipts r WHERE r.product_id = p.product_id) AS receipt_count
    FROM products p
)
SELECT product_id, name,
       CASE WHEN coalesce(name, '') = '' THEN 'no_name'
            WHEN regexp_matches(name, '^{WHITESPACE_PATTERN}|{WHITESPACE_PATTERN}$|\n') THEN 'untidy_name'
            WHEN namesakes > 0 THEN 'shared_name'
            WHEN product_id = 0 THEN 'zero_id' END AS reason,
       namesakes, receipt_count
FROM counted WHERE reason IS NOT NULL
"""

PLACEMENT_VALIDATIONS = f"""{VIEWS},
judged AS (
    SELECT r.warehouse_id, r.product_id, CASE
        WHEN r.warehouse_id NOT IN (SELECT warehouse_id FROM warehouses) THEN 'unknown_warehouse'
        WHEN coalesce(p.category, '') = '' THEN 'no_category'
        WHEN a.category IS NULL THEN 'not_accepted'
        WHEN coalesce(max_units, 0) <= 0 AND quantity > 0 THEN 'capacity_undefined'
        ELSE 'ok' END AS verdict
    FROM receipts r
    LEFT JOIN products p USING (product_id)
    LEFT JOIN accepting a USING (product_id, warehouse_id)
    LEFT JOIN limits USING (product_id, warehouse_id)
    WHERE r.warehouse_id IS NOT NULL
)
SELECT warehouse_id, verdict, count(*) AS receipt_count,
       count(DISTINCT product_id) AS product_count,
       count(*) / sum(count(*)) OVER (PARTITION BY warehouse_id) AS share
FROM judged GROUP BY warehouse_id, verdict
"""

REQUEST_VALIDATIONS = f"""{VIEWS}
SELECT u.receipt_id, update_id, u.warehouse_id, CASE
    WHEN r.receipt_id IS NULL THEN 'unknown_receipt'
    WHEN u.warehouse_id NOT IN (SELECT warehouse_id FROM warehouses) THEN 'unknown_warehouse'
    WHEN coalesce(p.category, '') = '' THEN 'no_category'
    WHEN c.product_id IS NULL THEN 'not_accepted'
    WHEN quantity IS NULL THEN 'invalid_quantity'
    WHEN if(max_units > 0, (stock + quantity) / max_units > 0.95, quantity > 0) THEN 'no_capacity'
    ELSE 'ok' END AS verdict
FROM assignment_updates u
LEFT JOIN receipts r ON r.receipt_id = u.receipt_id
LEFT JOIN products p ON p.product_id = r.product_id
LEFT JOIN catalogue_pairs c ON c.product_id = r.product_id AND c.warehouse_id = u.warehouse_id
WHERE u.receipt_id IS NOT NULL AND u.warehouse_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY u.receipt_id ORDER BY issued_at DESC, update_id DESC) = 1
"""
