-- The orders that the cancellation model scores, with their outcomes.
SELECT external_order_id, min(order_date) AS ordered_at, bool_or(len(reasons) > 0) AS was_cancelled
FROM {{judged_items}}
GROUP BY ALL
HAVING ordered_at >= TIMESTAMP '2022-04-01'
