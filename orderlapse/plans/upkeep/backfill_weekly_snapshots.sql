WITH snapshots AS (
    SELECT moment::DATE AS as_of, moment - INTERVAL 1 SECOND AS cutoff
    FROM generate_series(DATE '2022-01-01', DATE '2022-10-01', INTERVAL 1 MONTH) AS firsts(moment)
),
cancelled AS (
    SELECT as_of, cancelled_date AS day,
           count(DISTINCT external_order_id) AS orders, sum(cost) AS cost
    FROM {{reported_lines}}
    JOIN snapshots
      ON do_cancelled < cutoff
     AND (do_created < cutoff OR return_reason = 'Ready to Collect Order Not Collected')
    GROUP BY ALL
),
packed AS (
    SELECT as_of, packing_date AS day, count(DISTINCT external_order_id) AS orders
    FROM {{packings}}
    JOIN snapshots ON do_packing < cutoff
    GROUP BY ALL
)
SELECT as_of, year, period, week, date_range,
       sum(cancelled.orders)::BIGINT AS cancelled_orders,
       sum(packed.orders)::BIGINT AS total_orders,
       sum(cost) AS cancellation_amout,
       fy_period_week
FROM cancelled
LEFT JOIN packed USING (as_of, day)
LEFT JOIN {{fiscal_days}} ON calendar_date = day
GROUP BY ALL
