"""DuckDB reference SQL for the ``placement`` queries."""

from stowline.plans.common_sql import VIEWS

BACKLOG = f"""{VIEWS}
SELECT coalesce(category, '') AS category, count(*) AS receipt_count,
       count(DISTINCT product_id) AS product_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       min(received_on) AS oldest_on,
       count(*) FILTER ((SELECT max(received_on) FROM receipts) - received_on > 30) AS overdue_count
FROM pending LEFT JOIN products USING (product_id)
GROUP BY 1
"""

UNPLACEABLE = f"""{VIEWS}
SELECT receipt_id, product_id, quantity, category, status AS reason
FROM pending JOIN statuses USING (receipt_id) LEFT JOIN products USING (product_id)
WHERE status IN ('no_category', 'no_accepting_warehouse')
"""

CAPACITY_CHECKS = f"""{VIEWS}
SELECT receipt_id, warehouse_id, stock::DECIMAL(38, 0) + quantity AS units_after,
       CASE WHEN max_units > 0 THEN units_after / max_units END AS occupancy,
       CASE WHEN max_units > 0 THEN max_units::DECIMAL(38, 0) - stock END AS free_space,
       concat_ws(',', CASE WHEN occupancy > 0.95 THEN 'over_occupancy' END,
                      CASE WHEN free_space < quantity THEN 'insufficient_space' END,
                      CASE WHEN max_units <= 0 AND quantity > 0 THEN 'capacity_undefined' END)
           AS reasons,
       reasons = '' AS fits
FROM candidates
"""

BEST_BY_HISTORY = f"""{VIEWS}
SELECT receipt_id, status, warehouse_id, score
FROM statuses LEFT JOIN (SELECT * FROM ranked WHERE choice = 1) USING (receipt_id)
"""

FALLBACKS = f"""{VIEWS}
SELECT receipt_id, choice::INT AS choice, warehouse_id, score,
       CASE WHEN max_units > 0 THEN (stock + quantity) / max_units END AS occupancy
FROM ranked WHERE choice <= 3
"""
