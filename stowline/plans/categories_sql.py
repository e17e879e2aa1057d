"""DuckDB SQL reference queries for the ``categories`` plans."""

from stowline.plans.common_sql import VIEWS

TOKEN_COUNTS = f"""{VIEWS}
SELECT source, warehouse_id, token, count(product_id) AS product_count
FROM tokens LEFT JOIN products ON lower(category) = token
GROUP BY ALL
"""

MODEL_TOKENS = rf"""{VIEWS},
spelt AS (
    SELECT 'warehouses' AS source, warehouse_id, accepted_categories AS spelling FROM warehouses
    UNION ALL
    SELECT 'warehouse_lists', warehouse_id, '[' || array_to_string([
        CASE WHEN item IS NULL THEN 'None'
             WHEN item LIKE '%''%' AND item NOT LIKE '%"%'
                 THEN '"' || replace(item, '\', '\\') || '"'
             ELSE '''' || replace(replace(item, '\', '\\'), '''', '\''') || '''' END
        FOR item IN accepted_categories
    ], ', ') || ']'
    FROM warehouse_lists
),
trained AS (
    SELECT warehouse_id, count(DISTINCT product_id) AS pair_count
    FROM receipts JOIN products USING (product_id) GROUP BY warehouse_id
)
SELECT source, warehouse_id, coalesce(spelling, 'None') AS model_token,
       count(*) OVER sharing AS sharing_count,
       coalesce(sum(pair_count) OVER sharing, 0)::BIGINT AS training_rows
FROM spelt LEFT JOIN trained USING (warehouse_id)
WINDOW sharing AS (PARTITION BY source, coalesce(spelling, 'None'))
"""

LIST_CHANGES = f"""{VIEWS},
revised AS (
    SELECT product_id, category, warehouse_id
    FROM products JOIN tokens ON lower(category) = token AND source = 'warehouse_lists'
),
changes AS (
    SELECT *, 'gained' AS change_kind FROM (FROM revised EXCEPT FROM accepting)
    UNION ALL
    SELECT *, 'lost' FROM (FROM accepting EXCEPT FROM revised)
)
SELECT product_id, warehouse_id, change_kind, coalesce(stock, 0) AS stock,
       (SELECT count(*) FROM pending p WHERE p.product_id = changes.product_id) AS pending_count,
       (SELECT count(*) FROM revised r WHERE r.product_id = changes.product_id) AS warehouses_after
FROM changes LEFT JOIN stocks USING (product_id, warehouse_id)
"""

NEAR_MISSES = f"""{VIEWS},
categories AS (
    SELECT category, count(DISTINCT product_id) AS product_count,
           count(receipt_id) AS pending_count,
           regexp_replace(translate(lower(category), 'áéíóúüñ', 'aeiouun'), '[^a-z0-9]', '', 'g')
               AS loose
    FROM products LEFT JOIN pending USING (product_id) GROUP BY category
)
SELECT category, warehouse_id, min(token) AS token, product_count, pending_count
FROM categories
JOIN tokens ON loose = regexp_replace(translate(token, 'áéíóúüñ', 'aeiouun'), '[^a-z0-9]', '', 'g')
ANTI JOIN accepting USING (category, warehouse_id)
WHERE source = 'warehouses' AND loose <> ''
GROUP BY category, warehouse_id, product_count, pending_count
"""
