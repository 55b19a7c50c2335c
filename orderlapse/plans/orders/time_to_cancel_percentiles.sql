WITH waits AS (
    SELECT year, period, return_reason,
           list_sort(list(date_diff(
               'minute', date_trunc('minute', order_date), date_trunc('minute', do_cancelled)
           ))) AS minutes
    FROM {{fiscal_lines}}
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT year, period, return_reason,
       len(minutes) AS line_count,
       minutes[(line_count * 50 + 99) // 100] AS p50_minutes,
       minutes[(line_count * 90 + 99) // 100] AS p90_minutes,
       minutes[(line_count * 99 + 99) // 100] AS p99_minutes,
       minutes[-1] AS max_minutes
FROM waits
