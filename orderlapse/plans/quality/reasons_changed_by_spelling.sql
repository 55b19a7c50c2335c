WITH raw AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM store_order_items),
unpadded AS (
    SELECT * REPLACE (
        regexp_replace(str_id, '^[\s\xa0]*0*|[\s\xa0]+$', '', 'g') AS str_id,
        nullif(regexp_replace(parent_shipment_id, '^[\s\xa0]*0*|[\s\xa0]+$', '', 'g'), '')
            AS parent_shipment_id,
        regexp_replace(ship_status, '^[\s\xa0]*itemcancelled[\s\xa0]*$', 'ItemCancelled', 'i')
            AS ship_status,
        regexp_replace(modification_description, '^[\s\xa0]*cancelled[\s\xa0]*$', 'Cancelled', 'i')
            AS modification_description
    )
    FROM raw
),
reported AS (
    WITH store_order_items AS (SELECT * FROM raw)
    SELECT *, return_reason LIKE 'Ready%' AS rule FROM {{reported_lines}}
),
tidy AS (
    WITH store_order_items AS (SELECT * FROM unpadded)
    SELECT *, return_reason LIKE 'Ready%' AS rule FROM {{reported_lines}}
)
SELECT reported.return_reason AS reported_reason,
       tidy.return_reason AS tidy_reason,
       count(*) AS line_count,
       count(DISTINCT external_order_id) AS order_count,
       sum(coalesce(reported.cost, tidy.cost)) AS cost
FROM reported
FULL JOIN tidy USING (row_id, rule, external_order_id)
WHERE reported.return_reason IS DISTINCT FROM tidy.return_reason
GROUP BY ALL
