SELECT cancelled_date,
       count(DISTINCT external_order_id) AS cancelled_orders,
       any_value(packed_orders) AS total_orders,
       sum(cost) AS cancellation_amout
FROM {{reported_lines}}
LEFT JOIN {{daily_packed_orders}} ON packing_date = cancelled_date
GROUP BY ALL
