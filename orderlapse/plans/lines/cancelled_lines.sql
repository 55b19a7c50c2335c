SELECT line_id, shipment_id, external_order_id, str_id, cost, cancelled_date, return_reason
FROM {{reported_lines}}
