-- The shipments that the collection model scores, with their outcomes.
SELECT shipment_id, min(do_created) AS created_at, bool_or(len(reasons) > 0) AS not_collected
FROM {{judged_items}}
WHERE quantity_ready_to_collect > 0 AND str_id NOT IN ('9999', '9996')
GROUP BY ALL
HAVING created_at >= TIMESTAMP '2022-04-01'
