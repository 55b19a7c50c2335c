WITH shipments AS (
    SELECT str_id, shipment_id, min(do_created) AS created, min(do_packing) AS packed
    FROM store_orders
    WHERE str_id NOT IN ('9999', '9996')
    GROUP BY ALL
),
left_behind AS (
    SELECT shipment_id
    FROM {{reported_lines}}
    WHERE return_reason = 'Ready to Collect Order Not Collected'
)
SELECT str_id,
       count(*) AS shipment_count,
       avg(if(packed IS NULL, 1, 0)) AS unpacked_rate,
       avg(if(created::DATE = packed::DATE, 1, 0)) AS same_day_rate,
       avg(if(shipment_id IN (SELECT * FROM left_behind), 1, 0)) AS not_collected_rate
FROM shipments
GROUP BY str_id
