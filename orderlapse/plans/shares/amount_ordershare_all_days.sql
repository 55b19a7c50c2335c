SELECT cancelled_date,
       coalesce(store_cancellation_amount, 0) AS store_amount,
       if(store.cancelled_date IS NULL, 0, store_cancellation_ordershare) AS store_ordershare,
       coalesce(upfront_cancellation_amout, 0) AS upfront_amount,
       if(upfront.cancelled_date IS NULL, 0, upfront_cancellation_ordershare) AS upfront_ordershare,
       store_amount + upfront_amount AS total_amount,
       store_ordershare + upfront_ordershare AS total_ordershare
FROM {{store_cancellation_ordershare}} AS store
FULL JOIN {{upfront_cancellation_ordershare}} AS upfront USING (cancelled_date)
