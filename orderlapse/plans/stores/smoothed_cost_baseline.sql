WITH histories AS (
    SELECT *,
           list(cost::DOUBLE) OVER (
               PARTITION BY str_id, return_reason ORDER BY cancelled_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier
    FROM {{store_daily_cost}}
    WHERE cost IS NOT NULL
)
SELECT * EXCLUDE (earlier),
       list_reduce(earlier, lambda mean, day: 2 / 29 * day + 27 / 29 * mean) AS smoothed_cost,
       cost / nullif(smoothed_cost, 0) - 1 AS var
FROM histories
