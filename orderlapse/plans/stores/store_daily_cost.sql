SELECT str_id, return_reason, cancelled_date, sum(cost) AS cost
FROM {{reported_lines}}
GROUP BY ALL
