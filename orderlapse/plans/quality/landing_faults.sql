WITH fields AS (
    SELECT landing_id, column_name, raw_value, coalesce(trim(raw_value, ' '), '') AS bare
    FROM order_item_landing
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (landing_id))))
),
judged AS (
    SELECT *,
           CASE
               WHEN bare = '' THEN
                   column_name NOT IN ('line_id', 'shipment_id', 'external_order_id', 'str_id')
               WHEN column_name = 'line_id' THEN
                   regexp_full_match(bare, '-?\d+') AND try_cast(bare AS BIGINT) IS NOT NULL
               WHEN column_name IN ('quantity', 'quantity_ready_to_collect') THEN
                   regexp_full_match(bare, '-?\d+') AND try_cast(bare AS INTEGER) IS NOT NULL
               WHEN column_name = 'unit_price' THEN
                   regexp_full_match(bare, '-?\d{1,10}(\.\d\d?)?')
               WHEN column_name IN ('order_date', 'do_created', 'do_cancelled') THEN
                   regexp_full_match(bare, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                   AND bare[1:4] > '0000' AND bare[12:13] < '24' AND bare[18:19] < '60'
                   AND try_cast(bare AS TIMESTAMP) IS NOT NULL
               ELSE TRUE
           END AS sound
    FROM fields
)
SELECT landing_id, column_name, if(bare = '', 'missing', 'malformed') AS fault, raw_value
FROM judged
WHERE NOT sound
