WITH factors AS (
    SELECT *,
           cancelled_orders / total_orders AS share,
           cancelled_orders_ly / total_orders_ly AS share_ly,
           cancellation_amout / cancelled_orders AS value,
           cancellation_amout_ly / cancelled_orders_ly AS value_ly
    FROM {{year_over_year_aligned}}
)
SELECT year, week,
       cancellation_amout_ly AS amount_ly,
       (total_orders - total_orders_ly) * share_ly * value_ly AS volume_effect,
       total_orders * (share - share_ly) * value_ly AS share_effect,
       total_orders * share * (value - value_ly) AS value_effect,
       cancellation_amout AS amount
FROM factors
WHERE share + share_ly + value + value_ly IS NOT NULL
