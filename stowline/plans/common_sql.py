"""Business rules as DuckDB CTEs, shared by the other ``*_sql`` modules.

They favour readability and share no code with the Spark plans, so the two can be cross-checked.
"""

# Regex character class matching Unicode whitespace.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

VIEWS = rf"""
WITH masters AS (
    SELECT 'warehouses' AS source, warehouse_id, accepted_categories AS listed FROM warehouses
    UNION ALL
    SELECT 'warehouse_lists', warehouse_id, array_to_string(accepted_categories, ',')
    FROM warehouse_lists
),
tokens AS (
    SELECT DISTINCT source, warehouse_id,
           lower(regexp_replace(piece, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')) AS token
    FROM (
        SELECT *, unnest(string_split(regexp_replace(listed, '[\[\]''"]', '', 'g'), ',')) AS piece
        FROM masters
    )
    WHERE token <> ''
),
accepting AS (
    SELECT product_id, category, warehouse_id
    FROM products JOIN tokens ON lower(category) = token AND source = 'warehouses'
),
limits AS (
    SELECT product_id, warehouse_id, max(max_units) AS max_units, max(min_units) AS min_units
    FROM capacities GROUP BY ALL
),
stocks AS (
    SELECT product_id, warehouse_id, max(quantity) AS stock FROM inventory GROUP BY ALL
),
sold AS (
    SELECT product_id, warehouse_id, sum(quantity) AS units_sold
    FROM sales_history GROUP BY ALL
),
pending AS (
    SELECT receipt_id, product_id, quantity, received_on FROM receipts WHERE warehouse_id IS NULL
),
history AS (
    SELECT * FROM receipts JOIN products USING (product_id) JOIN warehouses USING (warehouse_id)
),
catalogue_pairs AS (
    SELECT product_id, warehouse_id, category, accepted_categories,
           coalesce(max_units, 0) AS max_units, coalesce(min_units, 0) AS min_units,
           coalesce(stock, 0) AS stock, coalesce(units_sold, 0) AS units_sold
    FROM accepting
    JOIN warehouses USING (warehouse_id)
    LEFT JOIN limits USING (product_id, warehouse_id)
    LEFT JOIN stocks USING (product_id, warehouse_id)
    LEFT JOIN sold USING (product_id, warehouse_id)
),
scoring AS (
    SELECT * FROM catalogue_pairs WHERE product_id IN (SELECT product_id FROM pending)
),
candidates AS (
    SELECT *, CASE WHEN max_units > 0 THEN (stock::HUGEINT + quantity) / max_units <= 0.95
                   ELSE quantity <= 0 END AS fits
    FROM pending JOIN catalogue_pairs USING (product_id)
    WHERE quantity IS NOT NULL
),
shares AS (
    SELECT category, warehouse_id, count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
    FROM history GROUP BY category, warehouse_id
),
ranked AS (
    SELECT *, coalesce(share, 0) AS score, row_number() OVER (
               PARTITION BY receipt_id ORDER BY coalesce(share, 0) DESC, warehouse_id
           ) AS choice
    FROM candidates LEFT JOIN shares USING (category, warehouse_id)
    WHERE fits
),
statuses AS (
    SELECT receipt_id, CASE
        WHEN coalesce(category, '') = '' THEN 'no_category'
        WHEN product_id NOT IN (SELECT product_id FROM accepting) THEN 'no_accepting_warehouse'
        WHEN quantity IS NULL THEN 'invalid_quantity'
        WHEN receipt_id NOT IN (SELECT receipt_id FROM candidates WHERE fits) THEN 'no_capacity'
        ELSE 'assigned' END AS status
    FROM pending LEFT JOIN products USING (product_id)
),
placements AS (
    SELECT product_id, category, warehouse_id, accepted_categories, count(*) AS receipt_count
    FROM history GROUP BY ALL
),
training AS (
    SELECT product_id, category, warehouse_id, accepted_categories, max_units, min_units,
           coalesce(stock, 0) AS stock, coalesce(units_sold, 0) * receipt_count AS units_sold
    FROM placements
    LEFT JOIN limits USING (product_id, warehouse_id)
    LEFT JOIN stocks USING (product_id, warehouse_id)
    LEFT JOIN sold USING (product_id, warehouse_id)
),
filled AS (
    SELECT * REPLACE (coalesce(max_units, 0) AS max_units, coalesce(min_units, 0) AS min_units)
    FROM training
),
matches AS (
    SELECT path,
           nullif(regexp_replace(regexp_extract(text, 'Producto:{WHITESPACE_PATTERN}*([^\n]+)', 1),
                                 '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g'), '') AS product_name,
           try_cast(regexp_extract(text, 'Cantidad:{WHITESPACE_PATTERN}*([0-9]+)', 1) AS BIGINT) AS quantity,
           nullif(regexp_extract(text, 'Fecha de Ingreso:{WHITESPACE_PATTERN}*(\d\d-\d\d-\d\d\d\d)', 1), '')
               AS date_text
    FROM receipt_texts
),
fields AS (
    SELECT *,
           CASE WHEN right(date_text, 4) <> '0000'
                THEN try_strptime(date_text, '%d-%m-%Y')::DATE END AS received_on,
           coalesce(product_name <> '' AND quantity <> 0 AND date_text <> '', false) AS complete
    FROM matches
),
accepted_documents AS (
    SELECT path, min(product_id) AS product_id, quantity, received_on
    FROM fields JOIN products ON name = product_name
    WHERE complete AND received_on IS NOT NULL
    GROUP BY path, quantity, received_on
    HAVING count(*) = 1 AND min(product_id) <> 0
),
updated_receipts AS (
    SELECT r.* REPLACE (coalesce(u.warehouse_id, r.warehouse_id) AS warehouse_id), u.update_id,
           coalesce(u.warehouse_id, r.warehouse_id) IS DISTINCT FROM r.warehouse_id AS changed
    FROM receipts r
    LEFT JOIN assignment_updates u ON u.receipt_id = r.receipt_id AND u.warehouse_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY r.receipt_id ORDER BY issued_at DESC, update_id DESC
    ) = 1
)
"""
