SELECT cancelled_date, return_reason, sum(cost) AS cost
FROM {{reported_lines}}
GROUP BY ALL
