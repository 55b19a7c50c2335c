SELECT cancelled_date, return_reason,
       count(*) FILTER (days_late > 1) AS late_lines,
       coalesce(sum(cost) FILTER (days_late <= 1), 0) AS on_time_cost,
       coalesce(sum(cost) FILTER (days_late > 1), 0) AS late_cost,
       max(days_late)::INTEGER AS max_days_late
FROM (SELECT *, loaded_at::DATE - cancelled_date AS days_late FROM {{reported_lines}})
GROUP BY ALL
HAVING late_lines > 0
