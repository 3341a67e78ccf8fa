SELECT order_id, count(*) AS n_rows, count(DISTINCT run_date) AS n_run_dates,
       min(run_date) AS first_run_date, max(run_date) AS last_run_date
FROM parcels
WHERE order_id IS NOT NULL AND order_id <> ''
GROUP BY order_id
HAVING count(*) > 1
