SELECT year, period,
       count(*) AS line_count,
       count(DISTINCT external_order_id) AS order_count,
       sum(cost) AS cost,
       min(cancelled_date) AS first_date,
       max(cancelled_date) AS last_date
FROM {{fiscal_lines}}
GROUP BY ALL
