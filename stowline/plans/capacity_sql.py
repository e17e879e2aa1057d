"""DuckDB SQL reference queries for the ``capacity`` plans."""

from stowline.plans.common_sql import VIEWS

HEADROOM = f"""{VIEWS}
SELECT product_id, warehouse_id, max_units, stock,
       CASE WHEN max_units > 0 THEN greatest(max_units * 95 // 100 - stock, 0) ELSE 0 END
           AS headroom,
       (sum(headroom) OVER (PARTITION BY product_id))::BIGINT AS product_headroom
FROM catalogue_pairs
"""

REJECTIONS = f"""{VIEWS}
SELECT warehouse_id, count(receipt_id) AS candidate_count, count(*) FILTER (fits) AS fit_count,
       count(*) FILTER (max_units > 0 AND (stock + quantity) / max_units > 0.95) AS over_occupancy,
       count(*) FILTER (max_units > 0 AND max_units - stock < quantity) AS insufficient_space,
       count(*) FILTER (max_units <= 0 AND quantity > 0) AS capacity_undefined
FROM warehouses LEFT JOIN candidates USING (warehouse_id)
GROUP BY warehouse_id
"""

OVERFILLED_PAIRS = f"""{VIEWS}
SELECT warehouse_id, product_id, count(*) AS receipt_count,
       sum(quantity)::BIGINT AS incoming_units, max_units, stock,
       (stock + incoming_units) / max_units AS occupancy,
       stock + incoming_units - max_units * 95 // 100 AS excess_units
FROM ranked WHERE choice = 1 AND max_units > 0
GROUP BY warehouse_id, product_id, max_units, stock
HAVING occupancy > 0.95
"""

PLACEABLE_BY_LIMIT = f"""{VIEWS},
per_receipt AS (
    SELECT lower(category) AS category, limit_percent, receipt_id, quantity,
           count(*) FILTER (
               CASE WHEN max_units > 0 THEN 100 * (stock + quantity) <= limit_percent * max_units
                    ELSE quantity <= 0 END
           ) AS fitting
    FROM candidates, unnest([70, 80, 90, 95, 100]) AS swept(limit_percent)
    GROUP BY ALL
)
SELECT category, limit_percent, count(*) AS receipt_count, sum(fitting)::BIGINT AS fit_count,
       count(*) FILTER (fitting > 0) AS placeable_count,
       coalesce(sum(quantity) FILTER (fitting > 0), 0)::BIGINT AS placeable_units
FROM per_receipt GROUP BY ALL
"""

STRANDED_BY_OUTAGE = f"""{VIEWS},
fitting AS (
    SELECT *, count(*) OVER (PARTITION BY receipt_id) = 1 AS stranded FROM candidates WHERE fits
)
SELECT warehouse_id, count(receipt_id) AS fit_count, count(*) FILTER (stranded) AS stranded_count,
       count(DISTINCT product_id) FILTER (stranded) AS stranded_products,
       coalesce(sum(quantity) FILTER (stranded), 0)::BIGINT AS stranded_units
FROM warehouses LEFT JOIN fitting USING (warehouse_id)
GROUP BY warehouse_id
"""

SHORTFALLS = f"""{VIEWS}
SELECT receipt_id, product_id, quantity, warehouse_id,
       greatest(((stock + quantity) * 20 + 18) // 19, 1) AS needed_max_units,
       needed_max_units - greatest(max_units, 0) AS extra_units
FROM candidates
QUALIFY NOT bool_or(fits) OVER (PARTITION BY receipt_id)
    AND row_number() OVER (PARTITION BY receipt_id ORDER BY extra_units, warehouse_id) = 1
"""

OCCUPANCY = f"""{VIEWS},
held AS (
    SELECT warehouse_id, coalesce(max_units, 0) AS max_units, coalesce(stock, 0) AS stock
    FROM limits FULL JOIN stocks USING (product_id, warehouse_id)
    WHERE product_id IS NOT NULL
)
SELECT warehouse_id, count(*) FILTER (max_units > 0) AS defined_pairs,
       coalesce(sum(max_units) FILTER (max_units > 0), 0)::BIGINT AS capacity_units,
       coalesce(sum(stock) FILTER (max_units > 0), 0)::BIGINT AS stock_units,
       stock_units / nullif(capacity_units, 0) AS occupancy,
       count(*) FILTER (max_units > 0 AND stock / max_units > 0.95) AS overfull_pairs,
       count(*) FILTER (max_units <= 0 AND stock > 0) AS undefined_stocked_pairs
FROM warehouses LEFT JOIN held USING (warehouse_id)
GROUP BY warehouse_id
"""

BELOW_MINIMUM = f"""{VIEWS}
SELECT warehouse_id, product_id, min_units, coalesce(stocks.stock, 0) AS stock,
       min_units - coalesce(stocks.stock, 0) AS missing_units,
       coalesce(units_sold, 0) AS units_sold,
       (SELECT coalesce(sum(quantity), 0)::BIGINT FROM pending p
        WHERE p.product_id = limits.product_id) AS pending_units
FROM limits
LEFT JOIN stocks USING (product_id, warehouse_id)
LEFT JOIN sold USING (product_id, warehouse_id)
WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND min_units > 0 AND missing_units > 0
"""
