WITH days AS (
    SELECT year, period, week, cancelled_date, sum(cost) AS cost
    FROM {{cancelled_orders_main}}
    GROUP BY ALL
),
weekly AS (
    SELECT year, period, week, sum(cancellation_amout) AS amount
    FROM {{cancelled_orders_week}}
    GROUP BY ALL
)
SELECT days.year, days.period, days.week,
       coalesce(sum(cost), 0) AS main_amount,
       coalesce(sum(store.store_cancellation_amount), 0) AS store_amount,
       coalesce(sum(upfront.upfront_cancellation_amout), 0) AS upfront_amount,
       coalesce(any_value(weekly.amount), 0) AS week_amount,
       coalesce(sum(total_store_upfront_cancellation_amount), 0) AS combined_amount,
       count(*) - count(combined.cancelled_date) AS dropped_days,
       main_amount - combined_amount AS dropped_amount,
       main_amount = week_amount AND main_amount = store_amount + upfront_amount AS balanced
FROM days
LEFT JOIN {{store_cancellation_ordershare}} AS store USING (cancelled_date)
LEFT JOIN {{upfront_cancellation_ordershare}} AS upfront USING (cancelled_date)
LEFT JOIN {{cancelled_amount_ordershare}} AS combined USING (cancelled_date)
LEFT JOIN weekly
  ON (weekly.year, weekly.period, weekly.week)
     IS NOT DISTINCT FROM (days.year, days.period, days.week)
GROUP BY days.year, days.period, days.week
