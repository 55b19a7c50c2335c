WITH delivered AS (
    SELECT * FROM store_order_items
    UNION ALL BY NAME
    SELECT * EXCLUDE (landing_id) FROM {{ingest_order_items}}
),
merged AS (
    WITH store_order_items AS (SELECT * FROM delivered)
    SELECT * FROM {{merge_order_item_changes}}
),
lines AS (
    WITH store_order_items AS (SELECT * FROM merged)
    SELECT *, unnest(reasons) AS return_reason FROM {{items_with_reasons}}
),
cancelled AS (
    SELECT cancelled_date, count(DISTINCT external_order_id) AS orders, sum(cost) AS amount
    FROM lines
    WHERE do_cancelled < TIMESTAMP '2022-11-14 23:59:59'
      AND (do_created < TIMESTAMP '2022-11-14 23:59:59'
           OR return_reason = 'Ready to Collect Order Not Collected')
    GROUP BY ALL
),
packed AS (
    SELECT do_packing::DATE AS cancelled_date, count(DISTINCT external_order_id) AS orders
    FROM store_orders
    WHERE do_packing > TIMESTAMP '2020-06-29' AND do_packing < TIMESTAMP '2022-11-14 23:59:59'
    GROUP BY ALL
),
calendar AS {{merged_calendar}},
days AS (WITH dim_date AS (SELECT * FROM calendar) SELECT * FROM {{fiscal_days}}),
weeks AS (
    SELECT year, period, week, date_range,
           sum(cancelled.orders)::BIGINT AS cancelled_orders,
           sum(packed.orders)::BIGINT AS total_orders,
           sum(amount) AS cancellation_amout,
           fy_period_week
    FROM cancelled
    LEFT JOIN packed USING (cancelled_date)
    LEFT JOIN days ON calendar_date = cancelled_date
    GROUP BY ALL
)
SELECT *,
       lag(cancelled_orders, 52, 0) OVER in_order AS cancelled_orders_ly,
       lag(total_orders, 52, 0) OVER in_order AS total_orders_ly,
       lag(cancellation_amout, 52, 0) OVER in_order AS cancellation_amout_ly,
       'P' || period || ' - W' || week AS period_week,
       'P' || period AS period_number
FROM weeks
WINDOW in_order AS (ORDER BY year NULLS LAST, period, week, date_range)
