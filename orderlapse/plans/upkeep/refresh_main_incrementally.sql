WITH seen AS (SELECT * FROM store_order_items WHERE loaded_at < TIMESTAMP '2022-10-15')
SELECT *
FROM (WITH store_order_items AS (SELECT * FROM seen) SELECT * FROM {{cancelled_orders_main}})
