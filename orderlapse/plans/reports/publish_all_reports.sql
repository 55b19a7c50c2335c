SELECT 'cancelled_orders_main' AS report_name, count(*) AS row_count, sum(cost) AS amount
FROM {{cancelled_orders_main}}
UNION ALL
SELECT 'store_cancellation_ordershare', count(*), sum(store_cancellation_amount)
FROM {{store_cancellation_ordershare}}
UNION ALL
SELECT 'upfront_cancellation_ordershare', count(*), sum(upfront_cancellation_amout)
FROM {{upfront_cancellation_ordershare}}
UNION ALL
SELECT 'cancelled_amount_ordershare', count(*), sum(total_store_upfront_cancellation_amount)
FROM {{cancelled_amount_ordershare}}
UNION ALL
SELECT 'cancelled_orders_dim', count(*), NULL
FROM {{cancelled_orders_dim}}
UNION ALL
SELECT 'cancelled_orders_week', count(*), sum(cancellation_amout)
FROM {{cancelled_orders_week}}
UNION ALL
SELECT 'cancelled_orders_summary', count(*), sum(cancellation_amout)
FROM {{cancelled_orders_summary}}
