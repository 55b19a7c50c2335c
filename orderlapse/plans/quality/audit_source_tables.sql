WITH item_checks AS (
    SELECT count(*) AS total_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store_order_items))
               AS items_repeated_row,
           count(*) - count(DISTINCT line_id) AS items_repeated_key,
           count(*) FILTER (unit_price IS NULL OR quantity IS NULL) AS items_no_cost,
           count(*) FILTER (unit_price < 0 OR quantity < 0) AS items_negative,
           count(*) FILTER (do_created < order_date) AS items_created_before_order,
           count(*) FILTER (do_cancelled < do_created) AS items_cancelled_before_created,
           count(*) FILTER (external_order_id NOT IN (SELECT external_order_id FROM store_orders))
               AS items_unknown_order,
           count(*) FILTER (shipment_id NOT IN (SELECT shipment_id FROM store_orders))
               AS items_unknown_shipment,
           count(do_cancelled)
               FILTER (do_cancelled::DATE NOT IN (SELECT calendar_date FROM dim_date))
               AS items_off_calendar
    FROM store_order_items
),
header_checks AS (
    SELECT count(*) AS total_rows,
           count(*) - count(DISTINCT shipment_id) AS orders_repeated_key,
           count(*) FILTER (do_packing < do_created) AS orders_packed_before_created
    FROM store_orders
)
SELECT check_name, total_rows, failed_rows
FROM item_checks UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
UNION ALL
SELECT check_name, total_rows, failed_rows
FROM header_checks UNPIVOT (failed_rows FOR check_name IN (COLUMNS(* EXCLUDE (total_rows))))
