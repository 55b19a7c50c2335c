WITH numbered AS (
    SELECT year, week,
           sum(cancelled_orders)::BIGINT AS cancelled_orders,
           sum(total_orders)::BIGINT AS total_orders,
           sum(cancellation_amout) AS cancellation_amout
    FROM {{cancelled_orders_week}}
    WHERE year IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
       earlier.cancelled_orders AS cancelled_orders_ly,
       earlier.total_orders AS total_orders_ly,
       earlier.cancellation_amout AS cancellation_amout_ly,
       (this.cancellation_amout - cancellation_amout_ly)::DOUBLE / nullif(cancellation_amout_ly, 0)
           AS amount_change
FROM numbered AS this
LEFT JOIN numbered AS earlier ON earlier.year = this.year - 1 AND earlier.week = this.week
