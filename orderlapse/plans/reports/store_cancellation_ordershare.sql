SELECT year, period, week, cancelled_date,
       sum(cost) AS store_cancellation_amount,
       count(DISTINCT external_order_id) / any_value(packed_orders) AS store_cancellation_ordershare
FROM {{fiscal_lines}}
LEFT JOIN {{daily_packed_orders}} ON packing_date = cancelled_date
WHERE return_reason <> 'Upfront Rejection (HD)'
GROUP BY ALL
