SELECT line_id, shipment_id, str_id, do_packing, do_cancelled,
       date_diff('minute', date_trunc('minute', do_packing), date_trunc('minute', do_cancelled))
           AS minutes_after_packing
FROM (SELECT DISTINCT line_id, shipment_id, do_cancelled FROM store_order_items)
JOIN (SELECT DISTINCT shipment_id, str_id, do_packing FROM store_orders) USING (shipment_id)
WHERE do_cancelled BETWEEN do_packing AND do_packing + INTERVAL 28 DAY
