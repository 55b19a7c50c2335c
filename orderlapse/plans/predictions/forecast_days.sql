-- The days that are forecast, with their actual cost and the trailing mean.
SELECT cancelled_date AS forecast_date, return_reason, cost AS actual_cost,
       first(moving_cost_4_weeks) OVER (PARTITION BY return_reason ORDER BY cancelled_date)
           AS baseline_cost
FROM {{trailing_cost_calendar_days}}
WHERE cancelled_date >= DATE '2022-09-17'
