-- Walks down from the shipments without a known parent; whatever is never reached is in a loop.
WITH RECURSIVE links AS {{shipment_links}},
descent AS (
    SELECT shipment_id, if(parent_id IS NULL, 'rooted', 'broken') AS chain_status,
           shipment_id AS root_shipment_id, str_id AS root_str_id, 0 AS hops
    FROM links
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT shipment_id FROM links)
    UNION ALL
    SELECT links.shipment_id, chain_status, root_shipment_id, root_str_id, hops + 1
    FROM descent
    JOIN links ON links.parent_id = descent.shipment_id
)
SELECT shipment_id, coalesce(chain_status, 'loop') AS chain_status,
       root_shipment_id, root_str_id, hops
FROM links
LEFT JOIN descent USING (shipment_id)
