"""DuckDB SQL batch queries equivalent to the final results of ``streams``."""

from stowline.plans.common_sql import VIEWS

CURRENT_RECEIPTS = f"{VIEWS} SELECT * EXCLUDE (changed) FROM updated_receipts"

SALES_TOTALS = """
SELECT warehouse_id, product_id, count(*) AS sale_count,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold
FROM sales_history
WHERE warehouse_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
"""

DAILY_INTAKE = """
SELECT received_on, coalesce(lower(category), '') AS category, count(*) AS receipt_count,
       count(*) FILTER (warehouse_id IS NULL) AS pending_count,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM receipts LEFT JOIN products USING (product_id)
WHERE received_on IS NOT NULL
GROUP BY 1, 2
"""

CATEGORY_ALERTS = f"""{VIEWS}
SELECT category, count(*) AS receipt_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       min(receipt_id) AS first_receipt_id, min(received_on) AS oldest_on
FROM pending JOIN statuses USING (receipt_id) JOIN products USING (product_id)
WHERE status = 'no_accepting_warehouse'
GROUP BY category
"""

WAITING_TIMES = f"""{VIEWS}
SELECT receipt_id, update_id, warehouse_id,
       (make_timestamp(epoch_us(issued_at))::DATE - received_on)::INT AS days_waited
FROM pending JOIN assignment_updates USING (receipt_id)
WHERE warehouse_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY receipt_id ORDER BY issued_at, update_id) = 1
"""
