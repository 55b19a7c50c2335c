SELECT *
FROM {{reported_lines}}
LEFT JOIN {{fiscal_days}} ON calendar_date = cancelled_date
