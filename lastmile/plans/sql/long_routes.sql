SELECT run_date, driver_id, total_distance_m / 1000.0 AS total_km
FROM current_plans
WHERE total_distance_m IS NOT NULL AND total_distance_m / 1000.0 >= 200
