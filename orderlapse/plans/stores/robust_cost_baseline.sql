WITH RECURSIVE clipping AS (
    SELECT str_id, return_reason, count(*) AS day_count, list(cost::DOUBLE) AS days, 0 AS rounds
    FROM {{store_daily_cost}}
    WHERE cost IS NOT NULL
    GROUP BY ALL
    UNION ALL
    SELECT str_id, return_reason, day_count,
           list_filter(days, lambda cost: abs(cost - mean) <= 3 * deviation) AS kept,
           rounds + 1
    FROM (SELECT *, list_avg(days) AS mean, list_stddev_samp(days) AS deviation FROM clipping)
    WHERE deviation > 0 AND len(kept) < len(days)
)
SELECT str_id, return_reason, day_count,
       len(days) AS kept_days,
       list_avg(days) AS baseline_cost,
       list_stddev_samp(days) AS spread,
       rounds
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY str_id, return_reason)
