SELECT run_date, lag_days, count(*) AS n_orders
FROM (
    SELECT run_date, CAST(run_date - CAST(created_ts AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lag_days
    FROM kept WHERE created_ts IS NOT NULL)
WHERE lag_days <> 0
GROUP BY run_date, lag_days
