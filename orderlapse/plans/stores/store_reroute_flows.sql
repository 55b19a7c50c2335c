WITH links AS {{shipment_links}}
SELECT parent.str_id AS from_str_id,
       child.str_id AS to_str_id,
       count(*) AS shipment_count,
       count(*) / sum(count(*)) OVER (PARTITION BY parent.str_id) AS share_of_moves
FROM links AS child
LEFT JOIN links AS parent ON parent.shipment_id = child.parent_id
WHERE child.parent_id IS NOT NULL
GROUP BY parent.str_id, child.str_id
