WITH given AS (
    SELECT str_id, shipment_id, min(do_created) AS given_at
    FROM store_orders
    WHERE str_id NOT IN ('9999', '9996')
    GROUP BY ALL
),
passed_on AS (SELECT parent_shipment_id FROM store_orders WHERE parent_shipment_id <> '0')
SELECT given.str_id,
       given_at::DATE AS store_date,
       count(DISTINCT given.shipment_id) AS shipments,
       count(DISTINCT given.shipment_id)
           FILTER (line_id IS NOT NULL OR given.shipment_id IN (SELECT * FROM passed_on))
           AS rejections,
       coalesce(sum(cost), 0) AS rejected_cost
FROM given
LEFT JOIN {{reported_lines}}
  ON nullif(parent_shipment_id, '0') = given.shipment_id
 AND return_reason <> 'Ready to Collect Order Not Collected'
WHERE given_at > TIMESTAMP '2020-06-29' AND given_at < TIMESTAMP '2022-10-14 23:59:59'
GROUP BY ALL
