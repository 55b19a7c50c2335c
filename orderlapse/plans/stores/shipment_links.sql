SELECT shipment_id,
       min(str_id) AS str_id,
       min(parent_shipment_id) FILTER (parent_shipment_id <> '0') AS parent_id
FROM store_orders
GROUP BY ALL
