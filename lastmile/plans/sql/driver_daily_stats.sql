SELECT driver_id, coalesce(r.days_reported, 0) AS days_reported, coalesce(p.days_routed, 0) AS days_routed,
       coalesce(p.total_stops, 0) AS total_stops, p.total_km
FROM (SELECT driver_id, count(DISTINCT run_date) AS days_reported FROM couriers GROUP BY driver_id) r
FULL OUTER JOIN (
    SELECT driver_id, count(*) AS days_routed, CAST(sum(len(stops)) AS BIGINT) AS total_stops,
           sum(total_distance_m) / 1000.0 AS total_km
    FROM current_plans GROUP BY driver_id) p USING (driver_id)
