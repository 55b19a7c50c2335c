-- Tries every line under every setting. One empty row keeps the settings when there are no lines.
WITH deliveries AS (
    SELECT * FROM {{reported_lines}}
    WHERE str_id = '9999' AND return_reason <> 'Ready to Collect Order Not Collected'
    UNION ALL BY NAME
    SELECT NULL AS line_id
),
trials AS (
    SELECT *, unnest(generate_series(5, 120, 5))::INTEGER AS threshold_minutes
    FROM (SELECT *, unnest(['boundary', 'elapsed']) AS minute_mode FROM deliveries)
),
judged AS (
    SELECT *,
           (coalesce(parent_shipment_id, '0') = '0'
            AND if(minute_mode = 'boundary',
                   minutes_to_create < threshold_minutes,
                   do_created < order_date + to_minutes(threshold_minutes))) IS TRUE AS upfront
    FROM trials
)
SELECT threshold_minutes, minute_mode,
       count(line_id) FILTER (upfront) AS upfront_lines,
       count(DISTINCT external_order_id) FILTER (upfront) AS upfront_orders,
       coalesce(sum(cost) FILTER (upfront), 0) AS upfront_cost,
       count(line_id) FILTER (NOT upfront) AS store_lines,
       coalesce(sum(cost) FILTER (NOT upfront), 0) AS store_cost
FROM judged
GROUP BY ALL
