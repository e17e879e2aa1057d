"""DuckDB reference SQL for the exact (non-approximate) ``profiles`` queries."""

from stowline.plans.common_sql import VIEWS

_NUMERIC_COLUMNS = ["max_units", "min_units", "stock", "units_sold"]
_CATEGORICAL_COLUMNS = ["category", "accepted_categories"]

_NUMERIC_DRIFT = """
SELECT warehouse_id, '{0}' AS feature_name, count(*) AS scoring_rows,
       (SELECT count(*) FROM filled t WHERE t.warehouse_id = s.warehouse_id) AS training_rows,
       count(*) FILTER (
           ({0} BETWEEN (SELECT min({0}) FROM filled) AND (SELECT max({0}) FROM filled)) IS NOT TRUE
       ) AS unseen_rows,
       avg({0}) AS scoring_mean,
       (SELECT avg(t.{0}) FROM filled t WHERE t.warehouse_id = s.warehouse_id) AS training_mean
FROM scoring s GROUP BY warehouse_id
"""

_CATEGORICAL_DRIFT = """
SELECT warehouse_id, '{0}', count(*),
       (SELECT count(*) FROM filled t WHERE t.warehouse_id = s.warehouse_id),
       count(*) FILTER (({0} IN (SELECT {0} FROM filled)) IS NOT TRUE), NULL, NULL
FROM scoring s GROUP BY warehouse_id
"""

_LOOKUP_TEMPLATE = """
SELECT '{name}' AS feature_name, count(*) AS value_count,
       coalesce(sum(value_rows) FILTER (classes > 1), 0)::BIGINT AS mixed_rows,
       sum(majority)::BIGINT AS majority_rows, sum(majority) / sum(value_rows) AS lookup_accuracy
FROM (
    SELECT count(*) AS classes, sum(class_rows) AS value_rows, max(class_rows) AS majority
    FROM (SELECT {columns}, warehouse_id, count(*) AS class_rows FROM filled GROUP BY ALL)
    GROUP BY {columns}
)
HAVING count(*) > 0
"""

SALES_INFLATION = f"""{VIEWS}
SELECT warehouse_id, count(*) AS pair_count,
       count(*) FILTER (t.units_sold <> coalesce(s.units_sold, 0)) AS inflated_pairs,
       coalesce(sum(s.units_sold), 0)::BIGINT AS plain_units,
       sum(t.units_sold)::BIGINT AS training_units, max(receipt_count) AS max_receipts,
       training_units / nullif(plain_units, 0) AS inflation
FROM training t
JOIN placements USING (product_id, warehouse_id)
LEFT JOIN sold s USING (product_id, warehouse_id)
GROUP BY warehouse_id
"""

DRIFT = VIEWS + "UNION ALL".join(
    [
        *map(_NUMERIC_DRIFT.format, _NUMERIC_COLUMNS),
        *map(_CATEGORICAL_DRIFT.format, _CATEGORICAL_COLUMNS),
    ]
)

LOOKUP_ACCURACY = VIEWS + "UNION ALL".join(
    [
        *(
            _LOOKUP_TEMPLATE.format(name=name, columns=name)
            for name in _NUMERIC_COLUMNS + _CATEGORICAL_COLUMNS
        ),
        _LOOKUP_TEMPLATE.format(
            name="all", columns=", ".join(_NUMERIC_COLUMNS + _CATEGORICAL_COLUMNS)
        ),
    ]
)
