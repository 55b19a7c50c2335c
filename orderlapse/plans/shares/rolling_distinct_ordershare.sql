SELECT end_date, span_days,
       count(DISTINCT cancelled) AS cancelled_orders,
       count(DISTINCT packed) AS packed_orders,
       cancelled_orders / nullif(packed_orders, 0) AS ordershare
FROM (SELECT day AS end_date, unnest([28, 84]) AS span_days FROM {{reported_days}})
LEFT JOIN {{order_days}} ON day > end_date - span_days AND day <= end_date
GROUP BY end_date, span_days
