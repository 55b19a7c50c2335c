WITH days AS (
    SELECT *,
           row_number() OVER series AS place,
           sum(cost) OVER earlier AS spent,
           count(cost) OVER earlier AS known_days
    FROM {{trailing_variance}}
    WINDOW series AS (PARTITION BY return_reason ORDER BY cancelled_date),
           earlier AS (series ROWS 84 PRECEDING EXCLUDE CURRENT ROW)
),
spikes AS (
    SELECT *, place - row_number() OVER (PARTITION BY return_reason ORDER BY place) AS episode
    FROM days
    WHERE spent > 0 AND 2 * cost * known_days > 3 * spent
)
SELECT return_reason,
       min(cancelled_date) AS first_date,
       max(cancelled_date) AS last_date,
       count(*) AS spike_days,
       sum(cost) AS cost,
       max(var) AS peak_var
FROM spikes
GROUP BY return_reason, episode
