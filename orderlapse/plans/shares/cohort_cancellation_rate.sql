WITH first_creations AS (
    SELECT external_order_id, min(do_created) AS created_at FROM store_orders GROUP BY ALL
)
SELECT created_at::DATE AS created_date,
       count(DISTINCT external_order_id) AS created_orders,
       count(DISTINCT external_order_id) FILTER (return_reason IS NOT NULL) AS cancelled_orders,
       count(DISTINCT external_order_id) FILTER (return_reason = 'Upfront Rejection (HD)')
           AS upfront_orders,
       count(DISTINCT external_order_id) FILTER (return_reason <> 'Upfront Rejection (HD)')
           AS store_side_orders,
       cancelled_orders / created_orders AS cancellation_rate
FROM first_creations
LEFT JOIN {{reported_lines}} USING (external_order_id)
WHERE created_at > TIMESTAMP '2020-06-29' AND created_at < TIMESTAMP '2022-10-14 23:59:59'
GROUP BY created_date
