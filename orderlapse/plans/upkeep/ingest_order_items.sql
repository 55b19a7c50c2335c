SELECT * REPLACE (
    try_cast(trim(line_id) AS BIGINT) AS line_id,
    try_cast(trim(unit_price) AS DECIMAL(12, 2)) AS unit_price,
    try_cast(trim(quantity) AS INTEGER) AS quantity,
    try_cast(trim(order_date) AS TIMESTAMP) AS order_date,
    try_cast(trim(do_created) AS TIMESTAMP) AS do_created,
    try_cast(trim(do_cancelled) AS TIMESTAMP) AS do_cancelled,
    try_cast(trim(quantity_ready_to_collect) AS INTEGER) AS quantity_ready_to_collect
)
FROM order_item_landing
WHERE landing_id NOT IN (SELECT landing_id FROM {{landing_faults}})
