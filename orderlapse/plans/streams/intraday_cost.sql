WITH lines AS (SELECT *, unnest(reasons) AS return_reason FROM {{items_with_reasons}}),
memberships AS (
    SELECT *,
           time_bucket(INTERVAL 15 MINUTE, do_cancelled) - to_minutes(unnest([0, 15, 30, 45]))
               AS span_start
    FROM lines
)
SELECT span_start, span_start + INTERVAL 1 HOUR AS span_end, return_reason,
       count(*) AS line_count, sum(cost) AS cost
FROM memberships
GROUP BY ALL
