SELECT cancelled_date,
       sum(cost) FILTER (return_reason <> 'Upfront Rejection (HD)') AS store_cancellation_amount,
       sum(cost) FILTER (return_reason = 'Upfront Rejection (HD)') AS upfront_cancellation_amout
FROM {{reported_lines}}
GROUP BY ALL
