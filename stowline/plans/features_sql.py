"""DuckDB reference SQL for the ``features`` queries."""

from stowline.plans.common_sql import VIEWS

_NUMERIC_COLUMNS = ["max_units", "min_units", "stock", "units_sold"]

_SALES_AS_BIGINT = "try_cast(units_sold AS BIGINT) AS units_sold"

_FITTED_VIEWS = f"""{VIEWS},
indicators AS (
    SELECT *, (row_number() OVER (ORDER BY block DESC, value NULLS LAST) + 3)::INT AS position
    FROM (
        SELECT 'category' AS block, category AS value, count(*) AS row_count
        FROM filled GROUP BY ALL
        UNION ALL
        SELECT 'accepted_categories', coalesce(accepted_categories, 'None'), count(*)
        FROM filled GROUP BY ALL
    )
)"""

_SCALED_FEATURES = ", ".join(
    f"""({name} - (SELECT min({name}) FROM filled))
        / (SELECT greatest(max({name}) - min({name}), 1) FROM filled) AS {name}_scaled"""
    for name in _NUMERIC_COLUMNS
)

_COMPACT_VECTOR = f"""
    product_id, warehouse_id, {_SCALED_FEATURES},
    (SELECT position FROM indicators
     WHERE block = 'category' AND value IS NOT DISTINCT FROM category) AS category_index,
    (SELECT position FROM indicators
     WHERE block <> 'category' AND value = coalesce(accepted_categories, 'None')) AS accepted_index,
    (SELECT coalesce(max(position) + 1, 0) FROM indicators) AS width
"""

_FEATURE_RANGES = " UNION ALL ".join(
    f"""SELECT {index}, '{name}', try_cast(min({name}) AS BIGINT), try_cast(max({name}) AS BIGINT),
               count(*)
        FROM filled HAVING count(*) > 0"""
    for index, name in enumerate(_NUMERIC_COLUMNS)
)

TRAINING_ROWS = (
    f"{VIEWS} SELECT * REPLACE (units_sold::DECIMAL(38, 0) AS units_sold) FROM training"
)

NARROW_TRAINING_ROWS = f"{VIEWS} SELECT * REPLACE ({_SALES_AS_BIGINT}) FROM training"

CANDIDATE_ROWS = f"{VIEWS} SELECT * REPLACE ({_SALES_AS_BIGINT}) FROM scoring"

LABEL_DICTIONARY = f"""{VIEWS},
sizes AS (
    SELECT warehouse_id, count(*) AS c, sum(count(*)) OVER () AS n, n - (n + 4) // 5 AS t
    FROM placements GROUP BY warehouse_id
),
quotas AS (
    SELECT *, c * t // n + (
        row_number() OVER (ORDER BY c * t % n DESC, warehouse_id) <= t - sum(c * t // n) OVER ()
    )::INT AS quota
    FROM sizes
)
SELECT warehouse_id, (row_number() OVER (ORDER BY warehouse_id) - 1)::INT AS label_index,
       quota::BIGINT AS train_rows, (c - quota)::BIGINT AS test_rows,
       t / (count(*) FILTER (quota > 0) OVER () * nullif(quota, 0)) AS weight
FROM quotas
"""

FITTED_FEATURES = f"""{_FITTED_VIEWS}
SELECT position AS feature_index, block || '_' || coalesce(value, 'None') AS feature_name,
       NULL::BIGINT AS min_value, NULL::BIGINT AS max_value, row_count
FROM indicators
UNION ALL {_FEATURE_RANGES}
"""

TRAINING_VECTORS = f"""{_FITTED_VIEWS}
SELECT {_COMPACT_VECTOR}, (dense_rank() OVER (ORDER BY warehouse_id) - 1)::INT AS label_index
FROM filled
"""

CANDIDATE_VECTORS = f"{_FITTED_VIEWS} SELECT {_COMPACT_VECTOR} FROM scoring"
