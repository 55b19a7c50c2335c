SELECT year, period, week, cancelled_date,
       sum(cost) AS upfront_cancellation_amout,
       count(DISTINCT external_order_id) / any_value(created_orders)
           AS upfront_cancellation_ordershare
FROM {{fiscal_lines}}
LEFT JOIN {{daily_created_orders}} ON created_date = cancelled_date
WHERE return_reason = 'Upfront Rejection (HD)'
GROUP BY ALL
