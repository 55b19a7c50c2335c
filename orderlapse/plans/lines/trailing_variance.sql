SELECT cancelled_date, return_reason, cost,
       (sum(cost) OVER long)::DOUBLE / count(cost) OVER long AS moving_cost,
       cost / nullif(moving_cost, 0) - 1 AS var,
       (sum(cost) OVER short)::DOUBLE / count(cost) OVER short AS moving_cost_4_weeks,
       cost / nullif(moving_cost_4_weeks, 0) - 1 AS var_4_weeks
FROM {{daily_cost_by_reason}}
WINDOW series AS (PARTITION BY return_reason ORDER BY cancelled_date),
       long AS (series ROWS 84 PRECEDING EXCLUDE CURRENT ROW),
       short AS (series ROWS 28 PRECEDING EXCLUDE CURRENT ROW)
