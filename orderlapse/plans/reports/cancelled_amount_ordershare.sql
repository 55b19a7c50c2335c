SELECT days.year, days.period, days.week, cancelled_date, fy_period_week,
       store_cancellation_amount, store_cancellation_ordershare,
       upfront_cancellation_amout, upfront_cancellation_ordershare,
       store_cancellation_amount + upfront_cancellation_amout
           AS total_store_upfront_cancellation_amount,
       store_cancellation_ordershare + upfront_cancellation_ordershare
           AS total_store_upfront_cancellation_ordershare
FROM {{store_cancellation_ordershare}}
JOIN {{upfront_cancellation_ordershare}} USING (cancelled_date)
LEFT JOIN {{fiscal_days}} AS days ON calendar_date = cancelled_date
