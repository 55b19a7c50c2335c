SELECT line_id, external_order_id, str_id, cost, cancelled_date, return_reason
FROM {{reported_lines}}
WHERE return_reason = 'Ready to Collect Order Not Collected'
