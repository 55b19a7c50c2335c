-- One row per order line and reason, with all the line's columns.
SELECT * EXCLUDE (reasons), unnest(reasons) AS return_reason
FROM {{judged_items}}
