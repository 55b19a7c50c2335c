SELECT year, period, week,
       count(DISTINCT cancelled) AS cancelled_orders,
       count(DISTINCT packed) AS packed_orders,
       cancelled_orders / nullif(packed_orders, 0) AS ordershare
FROM {{order_days}}
LEFT JOIN {{fiscal_days}} ON calendar_date = day
GROUP BY year, period, week
