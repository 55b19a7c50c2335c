WITH sums AS (
    SELECT year, period, week, return_reason, coalesce(sum(cost), 0) AS cost,
           list_position([
               'Upfront Rejection (HD)',
               'HD Store Rejection (Exception)',
               'C&C Store Rejection (Exception)',
               'Click & Collect Store Rejection - Customer chose free delivery',
               'Ready to Collect Order Not Collected'
           ], return_reason) AS reason_number
    FROM {{fiscal_lines}}
    GROUP BY ALL
)
SELECT year, period, week,
       sum(if(reason_number = 1, cost, 0)) AS upfront_cost,
       sum(if(reason_number = 2, cost, 0)) AS hd_store_cost,
       sum(if(reason_number = 3, cost, 0)) AS cc_store_cost,
       sum(if(reason_number = 4, cost, 0)) AS cc_free_cost,
       sum(if(reason_number = 5, cost, 0)) AS not_collected_cost,
       sum(cost) AS total_cost,
       first(return_reason ORDER BY cost DESC, reason_number) AS top_reason
FROM sums
GROUP BY ALL
