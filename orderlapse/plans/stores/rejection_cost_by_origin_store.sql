SELECT root_str_id AS origin_str_id, return_reason,
       count(*) AS line_count,
       count(DISTINCT external_order_id) AS order_count,
       sum(cost) AS cost,
       max(hops) AS max_hops
FROM {{reported_lines}}
LEFT JOIN {{shipment_reroute_chains}} USING (shipment_id)
WHERE return_reason NOT IN ('Upfront Rejection (HD)', 'Ready to Collect Order Not Collected')
GROUP BY ALL
