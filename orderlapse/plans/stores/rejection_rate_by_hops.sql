WITH lines AS (
    SELECT *, reasons[1] <> 'Ready to Collect Order Not Collected' AS rejected
    FROM {{judged_items}}
    WHERE do_created > TIMESTAMP '2020-06-29' AND do_created < TIMESTAMP '2022-10-14 23:59:59'
)
SELECT if(str_id IN ('9999', '9996') AND hops > 0, hops - 1, hops) AS hops,
       count(*) AS line_count,
       count(*) FILTER (rejected) AS rejected_lines,
       coalesce(sum(cost), 0) AS ordered_value,
       coalesce(sum(cost) FILTER (rejected), 0) AS rejected_cost,
       rejected_lines / line_count AS rejection_rate
FROM lines
LEFT JOIN {{shipment_reroute_chains}} USING (shipment_id)
GROUP BY 1
