WITH lost AS (
    SELECT year, period, str_id,
           coalesce(sum(cost), 0) AS cost,
           count(DISTINCT external_order_id) AS not_collected_orders
    FROM {{fiscal_lines}}
    WHERE return_reason = 'Ready to Collect Order Not Collected'
    GROUP BY ALL
),
packed AS (
    SELECT year, period, str_id, count(DISTINCT external_order_id) AS orders
    FROM {{packings}}
    LEFT JOIN {{fiscal_days}} ON calendar_date = packing_date
    GROUP BY ALL
)
SELECT lost.*,
       coalesce(packed.orders, 0) AS packed_orders,
       not_collected_orders / packed.orders AS ordershare,
       (rank() OVER (PARTITION BY lost.year, lost.period ORDER BY cost DESC))::INTEGER AS cost_rank
FROM lost
LEFT JOIN packed
  ON packed.str_id = lost.str_id
 AND packed.year IS NOT DISTINCT FROM lost.year
 AND packed.period IS NOT DISTINCT FROM lost.period
