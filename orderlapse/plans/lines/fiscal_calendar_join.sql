SELECT line_id, shipment_id, external_order_id, str_id, cost, cancelled_date, return_reason,
       year, period, week, week_end
FROM {{fiscal_lines}}
