"""DuckDB reference SQL for the history baseline, the only model-free ``evaluation`` query."""

from stowline.plans.common_sql import VIEWS

BASELINE_REPORT = f"""{VIEWS},
past AS (SELECT * FROM history WHERE received_on < DATE '2024-09-01'),
favourites AS (
    SELECT category, warehouse_id FROM past GROUP BY category, warehouse_id
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, warehouse_id) = 1
),
guesses AS (
    SELECT h.warehouse_id AS actual, coalesce(f.warehouse_id, (
               SELECT warehouse_id FROM past GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
           )) AS guess
    FROM history h LEFT JOIN favourites f ON f.category IS NOT DISTINCT FROM h.category
    WHERE received_on >= DATE '2024-09-01' AND EXISTS (FROM past)
),
classes AS (
    SELECT class::VARCHAR AS label,
           count(*) FILTER (actual = class) AS support,
           count(*) FILTER (guess = class) AS predicted,
           count(*) FILTER (actual = class AND guess = class) AS correct,
           coalesce(correct / nullif(predicted, 0), 0) AS precision_score,
           coalesce(correct / nullif(support, 0), 0) AS recall_score,
           coalesce(
               2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0
           ) AS f1_score
    FROM (SELECT actual AS class FROM guesses UNION SELECT guess FROM guesses)
    JOIN guesses ON class IN (actual, guess)
    GROUP BY class
)
SELECT * FROM classes
UNION ALL
SELECT average, sum(support)::BIGINT, sum(predicted)::BIGINT, sum(correct)::BIGINT,
       sum(precision_score * weight) / sum(weight), sum(recall_score * weight) / sum(weight),
       sum(f1_score * weight) / sum(weight)
FROM (
    SELECT *, 'macro' AS average, 1 AS weight FROM classes
    UNION ALL
    SELECT *, 'weighted', support FROM classes
)
GROUP BY average
"""
