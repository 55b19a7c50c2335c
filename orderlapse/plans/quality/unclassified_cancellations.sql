SELECT cancelled_date,
       CASE
           WHEN str_id IN ('9999', '9996') THEN 'created_out_of_bounds'
           WHEN quantity_ready_to_collect > 0 THEN 'status_mismatch'
           ELSE 'not_ready'
       END AS cause,
       count(*) AS line_count,
       count(DISTINCT external_order_id) AS order_count,
       sum(cost) AS cost
FROM {{judged_items}}
WHERE len(reasons) = 0
  AND do_cancelled > TIMESTAMP '2020-06-29' AND do_cancelled < TIMESTAMP '2022-10-14 23:59:59'
GROUP BY ALL
