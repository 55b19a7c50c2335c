WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY year NULLS LAST, period, week, date_range) AS place
    FROM {{cancelled_orders_week}}
)
SELECT this.* EXCLUDE (place),
       if(this.place > 52, earlier.cancelled_orders, 0) AS cancelled_orders_ly,
       if(this.place > 52, earlier.total_orders, 0) AS total_orders_ly,
       if(this.place > 52, earlier.cancellation_amout, 0) AS cancellation_amout_ly,
       'P' || this.period || ' - W' || this.week AS period_week,
       'P' || this.period AS period_number
FROM numbered AS this
LEFT JOIN numbered AS earlier ON earlier.place = this.place - 52
ORDER BY this.place
