WITH merged AS {{merge_order_item_changes}},
lines AS (
    WITH store_order_items AS (SELECT * FROM merged)
    SELECT *, unnest(reasons) AS return_reason FROM {{items_with_reasons}}
)
SELECT cancelled_date, return_reason, count(*) AS line_count, sum(cost) AS cost
FROM lines
WHERE do_cancelled < TIMESTAMP '2022-11-14 23:59:59'
  AND (do_created < TIMESTAMP '2022-11-14 23:59:59'
       OR return_reason = 'Ready to Collect Order Not Collected')
GROUP BY ALL
