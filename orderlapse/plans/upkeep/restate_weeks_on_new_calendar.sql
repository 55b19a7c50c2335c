WITH merged AS {{merged_calendar}}
SELECT * FROM (WITH dim_date AS (SELECT * FROM merged) SELECT * FROM {{cancelled_orders_week}})
