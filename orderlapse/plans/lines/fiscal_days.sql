SELECT calendar_date,
       accounting_year AS year,
       accounting_month_number AS period,
       accounting_week_number AS week,
       calendar_week_end_date AS week_end,
       format('{} -- {}', week_end - 6, week_end) AS date_range,
       format('FY{}P{}W{}', right(year::VARCHAR, 2), period, week) AS fy_period_week,
       format('P{} - W{}', period, week) AS period_week,
       format('P{}', period) AS period_number
FROM dim_date
