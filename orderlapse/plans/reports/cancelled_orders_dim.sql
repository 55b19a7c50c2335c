SELECT DISTINCT cancelled_date, year, week, period, period_week, fy_period_week, period_number
FROM {{fiscal_lines}}
