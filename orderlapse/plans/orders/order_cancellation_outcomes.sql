SELECT external_order_id,
       count(*) AS line_count,
       count(*) FILTER (hit) AS hit_lines,
       coalesce(sum(cost), 0) AS order_value,
       coalesce(sum(cost) FILTER (hit), 0) AS hit_value,
       if(hit_lines = line_count, 'full', 'partial') AS outcome,
       list_sort(list_distinct(flatten(list(reasons)))) AS reasons,
       min(do_cancelled) FILTER (hit) AS first_cancelled,
       max(do_cancelled) FILTER (hit) AS last_cancelled
FROM (SELECT *, len(reasons) > 0 AS hit FROM {{judged_items}})
GROUP BY external_order_id
HAVING hit_lines > 0
