WITH grid AS (
    SELECT day AS cancelled_date,
           unnest([
               'Upfront Rejection (HD)',
               'HD Store Rejection (Exception)',
               'C&C Store Rejection (Exception)',
               'Click & Collect Store Rejection - Customer chose free delivery',
               'Ready to Collect Order Not Collected'
           ]) AS return_reason
    FROM {{reported_days}}
),
filled AS (
    SELECT cancelled_date, return_reason, coalesce(cost, 0) AS cost
    FROM grid
    LEFT JOIN {{daily_cost_by_reason}} USING (cancelled_date, return_reason)
)
SELECT *,
       avg(cost) OVER (series ROWS 84 PRECEDING EXCLUDE CURRENT ROW) AS moving_cost,
       cost / nullif(moving_cost, 0) - 1 AS var,
       avg(cost) OVER (series ROWS 28 PRECEDING EXCLUDE CURRENT ROW) AS moving_cost_4_weeks,
       cost / nullif(moving_cost_4_weeks, 0) - 1 AS var_4_weeks
FROM filled
WINDOW series AS (PARTITION BY return_reason ORDER BY cancelled_date)
