SELECT * EXCLUDE (loaded_at)
FROM store_order_items
WHERE line_id NOT IN (SELECT line_id FROM order_item_changes)
UNION ALL
SELECT DISTINCT * EXCLUDE (change_id, change_type, changed_at)
FROM order_item_changes
WHERE change_type <> 'D'
  AND change_id IN (SELECT max(change_id) FROM order_item_changes GROUP BY line_id)
