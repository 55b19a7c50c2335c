SELECT line_id, external_order_id, minutes_to_create, cost, cancelled_date, return_reason
FROM {{reported_lines}}
WHERE str_id = '9999' AND return_reason <> 'Ready to Collect Order Not Collected'
