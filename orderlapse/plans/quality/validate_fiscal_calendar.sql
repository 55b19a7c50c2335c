WITH dated AS (SELECT * FROM dim_date_staging WHERE calendar_date IS NOT NULL),
faults AS (
    SELECT calendar_date, 'repeated' AS fault FROM dated GROUP BY 1 HAVING count(*) > 1
    UNION
    SELECT calendar_date, 'conflict' FROM (SELECT DISTINCT * FROM dated)
    GROUP BY 1 HAVING count(*) > 1
    UNION
    SELECT calendar_date, 'incomplete' FROM dim_date_staging
    WHERE calendar_date IS NULL OR accounting_year IS NULL OR accounting_month_number IS NULL
       OR accounting_week_number IS NULL OR calendar_week_end_date IS NULL
    UNION
    SELECT calendar_date, 'out_of_range' FROM dated
    WHERE accounting_month_number NOT BETWEEN 1 AND 12
       OR accounting_week_number NOT BETWEEN 1 AND 53
    UNION
    SELECT calendar_date, 'week_end' FROM dated
    WHERE calendar_week_end_date NOT BETWEEN calendar_date AND calendar_date + 6
    UNION
    SELECT moment::DATE, 'missing'
    FROM (
        SELECT unnest(range(min(calendar_date), max(calendar_date), INTERVAL 1 DAY)) AS moment
        FROM dated
    )
    WHERE moment::DATE NOT IN (SELECT calendar_date FROM dated)
)
SELECT calendar_date, fault,
       (SELECT count(*)
        FROM dim_date_staging AS delivered
        WHERE delivered.calendar_date IS NOT DISTINCT FROM faults.calendar_date) AS row_count
FROM faults
