SELECT ['week', 'period', 'year', 'total'][1 + grouping(year) + grouping(period) + grouping(week)]
           AS fiscal_level,
       year, period, week,
       coalesce(lines.return_reason, 'All') AS return_reason,
       count(*) AS line_count,
       count(DISTINCT external_order_id) AS order_count,
       sum(cost) AS cost
FROM {{fiscal_lines}} AS lines
GROUP BY ROLLUP (year, period, week), ROLLUP (lines.return_reason)
HAVING line_count > 0
