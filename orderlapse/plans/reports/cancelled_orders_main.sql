SELECT year, period, week, fy_period_week, cancelled_date, cost,
       moving_cost, var, moving_cost_4_weeks, var_4_weeks, return_reason
FROM {{trailing_variance}}
LEFT JOIN {{fiscal_days}} ON calendar_date = cancelled_date
