SELECT moment::DATE AS day
FROM range(DATE '2020-06-29', DATE '2022-10-15', INTERVAL 1 DAY) AS days(moment)
