WITH current_rows AS (
    SELECT DISTINCT *
    FROM {{judged_items}}
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY line_id)
),
current_days AS (
    SELECT cancelled_date,
           sum(cost * len(reasons)) AS current_cost,
           sum(cost) AS once_cost,
           count(*) AS once_lines,
           count(*) FILTER (len(reasons) = 2) AS overlap_lines
    FROM current_rows
    WHERE len(reasons) > 0
    GROUP BY ALL
)
SELECT cancelled_date,
       coalesce(sum(cost), 0) AS reported_cost,
       coalesce(any_value(current_cost), 0) AS current_cost,
       coalesce(any_value(once_cost), 0) AS once_cost,
       coalesce(any_value(once_lines), 0) AS once_lines,
       coalesce(any_value(overlap_lines), 0) AS overlap_lines
FROM {{reported_lines}}
LEFT JOIN current_days USING (cancelled_date)
GROUP BY ALL
