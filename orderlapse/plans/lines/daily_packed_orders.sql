SELECT packing_date, count(DISTINCT external_order_id) AS packed_orders
FROM {{packings}}
GROUP BY ALL
