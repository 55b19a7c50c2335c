SELECT do_created::DATE AS created_date, count(DISTINCT external_order_id) AS created_orders
FROM store_orders
WHERE do_created > TIMESTAMP '2020-06-29' AND do_created < TIMESTAMP '2022-10-14 23:59:59'
GROUP BY ALL
