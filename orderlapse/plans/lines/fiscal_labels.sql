SELECT DISTINCT year, period, week, date_range, fy_period_week, period_week, period_number
FROM {{fiscal_lines}}
