SELECT run_date, order_id, count(*) AS n_occurrences, count(DISTINCT driver_id) AS n_routes
FROM (SELECT run_date, driver_id, unnest(stops).order_id AS order_id FROM current_plans)
WHERE order_id IS NOT NULL
GROUP BY run_date, order_id
HAVING count(*) > 1
