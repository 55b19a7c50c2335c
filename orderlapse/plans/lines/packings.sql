SELECT external_order_id, str_id, do_packing, do_packing::DATE AS packing_date
FROM store_orders
WHERE do_packing > TIMESTAMP '2020-06-29' AND do_packing < TIMESTAMP '2022-10-14 23:59:59'
