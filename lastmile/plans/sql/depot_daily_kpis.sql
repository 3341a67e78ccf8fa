SELECT run_date, depot_id, count(*) AS routes, CAST(sum(len(stops)) AS BIGINT) AS stops,
       CASE WHEN count(total_distance_m) > 0 THEN (CAST(sum(total_distance_m) AS BIGINT) + 5) // 10 / 100.0 END
           AS total_km,
       (2 * 100 * CAST(sum(len(stops)) AS BIGINT) + count(*)) // (2 * count(*)) / 100.0 AS stops_per_route
FROM current_plans
GROUP BY run_date, depot_id
