-- The calendar with the sound dates of the delivered one merged in.
WITH accepted AS (
    SELECT DISTINCT *
    FROM dim_date_staging
    ANTI JOIN (SELECT * FROM {{validate_fiscal_calendar}} WHERE fault <> 'repeated')
        USING (calendar_date)
    WHERE calendar_date IS NOT NULL
)
SELECT * FROM accepted
UNION ALL
SELECT * FROM dim_date ANTI JOIN accepted USING (calendar_date)
