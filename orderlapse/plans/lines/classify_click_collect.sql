SELECT line_id, external_order_id, cost, cancelled_date, return_reason
FROM {{reported_lines}}
WHERE str_id = '9996' AND return_reason <> 'Ready to Collect Order Not Collected'
