-- Every order line with its cost and the list of its reasons, before any cutoff is applied.
WITH described AS (
    SELECT *,
           (unit_price::DECIMAL(23, 2) * quantity)::DECIMAL(23, 2) AS cost,
           do_cancelled::DATE AS cancelled_date,
           date_diff('minute', date_trunc('minute', order_date), date_trunc('minute', do_created))
               AS minutes_to_create
    FROM store_order_items
)
SELECT *,
       list_filter([
           CASE
               WHEN do_cancelled IS NULL OR (do_created > TIMESTAMP '2020-06-29') IS NOT TRUE
                   THEN NULL
               WHEN str_id = '9999' AND minutes_to_create < 45
                    AND coalesce(parent_shipment_id, '0') = '0'
                   THEN 'Upfront Rejection (HD)'
               WHEN str_id = '9999'
                   THEN 'HD Store Rejection (Exception)'
               WHEN str_id = '9996' AND trim(modification_description, ' ') = 'Cancelled'
                   THEN 'C&C Store Rejection (Exception)'
               WHEN str_id = '9996'
                   THEN 'Click & Collect Store Rejection - Customer chose free delivery'
           END,
           CASE
               WHEN do_cancelled > TIMESTAMP '2020-06-29' AND quantity_ready_to_collect > 0
                    AND trim(ship_status, ' ') = 'ItemCancelled'
                   THEN 'Ready to Collect Order Not Collected'
           END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM described
