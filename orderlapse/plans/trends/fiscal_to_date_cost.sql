WITH days AS (
    SELECT cancelled_date, return_reason, year, period, week, coalesce(sum(cost), 0) AS cost
    FROM {{fiscal_lines}}
    WHERE calendar_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       sum(cost) OVER (PARTITION BY return_reason, year, period, week ORDER BY cancelled_date)
           AS week_to_date,
       sum(cost) OVER (PARTITION BY return_reason, year, period ORDER BY cancelled_date)
           AS period_to_date,
       sum(cost) OVER (PARTITION BY return_reason, year ORDER BY cancelled_date) AS year_to_date
FROM days
