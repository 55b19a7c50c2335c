WITH ordered AS (
    SELECT *, coalesce(sum(cost) OVER (PARTITION BY year, period, week), 0) AS ordered_value
    FROM {{judged_items}}
    LEFT JOIN {{fiscal_days}} ON calendar_date = order_date::DATE
    WHERE order_date IS NOT NULL
),
ages AS (
    SELECT year, period, week, ordered_value,
           (cancelled_date - order_date::DATE)::INTEGER AS age_days,
           count(*) AS line_count,
           coalesce(sum(cost), 0) AS cost
    FROM (SELECT *, unnest(reasons) FROM ordered)
    GROUP BY ALL
)
SELECT year, period, week, age_days, line_count, cost,
       sum(cost) OVER (PARTITION BY year, period, week ORDER BY age_days) AS cumulative_cost,
       ordered_value,
       cumulative_cost::DOUBLE / nullif(ordered_value, 0) AS cumulative_share
FROM ages
