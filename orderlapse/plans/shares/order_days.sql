SELECT cancelled_date AS day, external_order_id AS cancelled, NULL AS packed
FROM {{reported_lines}}
UNION
SELECT packing_date, NULL, external_order_id
FROM {{packings}}
