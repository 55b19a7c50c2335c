SELECT year, period, week, date_range,
       sum(cancelled_orders)::BIGINT AS cancelled_orders,
       sum(total_orders)::BIGINT AS total_orders,
       sum(cancellation_amout) AS cancellation_amout,
       fy_period_week
FROM {{daily_order_totals}}
LEFT JOIN {{fiscal_days}} ON calendar_date = cancelled_date
GROUP BY ALL
