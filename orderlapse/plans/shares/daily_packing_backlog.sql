WITH order_dates AS (
    SELECT min(do_created)::DATE AS created, min(do_packing)::DATE AS packed
    FROM store_orders
    GROUP BY external_order_id
    HAVING created IS NOT NULL
)
SELECT day AS calendar_date,
       (SELECT count(*) FROM order_dates WHERE created = day) AS new_orders,
       (SELECT count(*) FROM order_dates WHERE created = day AND packed IS NULL)
           AS never_packed_orders,
       (SELECT count(*) FROM order_dates WHERE packed = day) AS first_packed_orders,
       (SELECT count(*) FROM order_dates WHERE created <= day AND packed > day) AS waiting_orders
FROM {{reported_days}}
