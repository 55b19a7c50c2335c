WITH records AS (
    SELECT * EXCLUDE (loaded_at), 0 AS version, NULL::BIGINT AS change_id,
           loaded_at AS recorded_at, false AS is_deleted
    FROM store_order_items
    UNION ALL
    SELECT * EXCLUDE (change_id, change_type, changed_at),
           row_number() OVER (PARTITION BY line_id ORDER BY change_id), change_id,
           changed_at, change_type = 'D'
    FROM (SELECT DISTINCT * FROM order_item_changes)
),
dated AS (
    SELECT * EXCLUDE (recorded_at),
           if(version = 0, recorded_at,
              max(recorded_at) OVER (PARTITION BY line_id ORDER BY version)) AS valid_from
    FROM records
)
SELECT this.* EXCLUDE (is_deleted) REPLACE (this.version::INTEGER AS version),
       successor.valid_from AS valid_to, this.is_deleted
FROM dated this
LEFT JOIN dated successor
    ON successor.line_id = this.line_id AND successor.version = this.version + 1
