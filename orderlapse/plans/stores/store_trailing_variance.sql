SELECT *,
       avg(cost) OVER (series ROWS 84 PRECEDING EXCLUDE CURRENT ROW) AS moving_cost,
       cost / nullif(moving_cost, 0) - 1 AS var,
       avg(cost) OVER (series ROWS 28 PRECEDING EXCLUDE CURRENT ROW) AS moving_cost_4_weeks,
       cost / nullif(moving_cost_4_weeks, 0) - 1 AS var_4_weeks
FROM {{store_daily_cost}}
WINDOW series AS (PARTITION BY str_id, return_reason ORDER BY cancelled_date)
