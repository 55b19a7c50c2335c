WITH weekly_orders AS (
    SELECT year, period, week, external_order_id,
           count(*) AS line_count, coalesce(sum(cost), 0) AS cost
    FROM {{fiscal_lines}}
    GROUP BY ALL
)
SELECT year, period, week,
       (row_number() OVER (fiscal_week ORDER BY cost DESC, external_order_id))::INTEGER
           AS cost_rank,
       external_order_id, line_count, cost,
       cost::DOUBLE / nullif(sum(cost) OVER fiscal_week, 0) AS week_share
FROM weekly_orders
WINDOW fiscal_week AS (PARTITION BY year, period, week)
QUALIFY cost_rank <= 10
