-- Every order line with the reasons that count on the pinned reporting day.
SELECT * REPLACE (
    list_filter(
        reasons,
        lambda reason: do_cancelled < TIMESTAMP '2022-10-14 23:59:59'
            AND (reason = 'Ready to Collect Order Not Collected'
                 OR do_created < TIMESTAMP '2022-10-14 23:59:59')
    ) AS reasons
)
FROM {{items_with_reasons}}
