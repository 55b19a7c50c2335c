WITH moments AS (
    SELECT str_id, do_cancelled, count(*) AS lines, sum(cost) AS cost,
           do_cancelled - lag(do_cancelled) OVER (PARTITION BY str_id ORDER BY do_cancelled) AS gap
    FROM {{items_with_reasons}}
    WHERE do_cancelled IS NOT NULL
    GROUP BY str_id, do_cancelled
),
numbered AS (
    SELECT *,
           sum(if(gap > INTERVAL 30 MINUTE, 1, 0)) OVER (PARTITION BY str_id ORDER BY do_cancelled)
               AS burst
    FROM moments
)
SELECT str_id,
       min(do_cancelled) AS first_cancelled,
       max(do_cancelled) AS last_cancelled,
       sum(lines)::BIGINT AS line_count,
       sum(cost) AS cost
FROM numbered
GROUP BY str_id, burst
HAVING line_count >= 5
