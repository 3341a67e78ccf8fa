WITH zone_keys AS (SELECT lower(trim(district)) AS zkey, min(depot_id) AS depot_id FROM zones GROUP BY 1),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run_date, driver_id ORDER BY reported_at DESC) AS rn FROM couriers)
    WHERE rn = 1
),
o AS (
    SELECT c.run_date, coalesce(z.depot_id, 'DEP-01') AS depot_id, count(*) AS n_orders,
           CAST(sum(floor(coalesce(c.weight_kg, 5.0) * 10)) AS BIGINT) AS demand_units
    FROM clean c LEFT JOIN zone_keys z ON lower(trim(c.district)) = z.zkey GROUP BY 1, 2
),
f AS (
    SELECT l.run_date, coalesce(z.depot_id, 'DEP-01') AS depot_id, count(*) AS n_couriers,
           CAST(sum(floor(l.capacity_kg * 10)) AS BIGINT) AS capacity_units
    FROM latest l LEFT JOIN zone_keys z ON lower(trim(l.district)) = z.zkey
    WHERE l.status = 'available' AND l.capacity_kg > 0 AND NOT isnan(l.capacity_kg) GROUP BY 1, 2
)
SELECT run_date, depot_id, coalesce(n_orders, 0) AS n_orders, coalesce(demand_units, 0) AS demand_units,
       coalesce(n_couriers, 0) AS n_couriers, coalesce(capacity_units, 0) AS capacity_units,
       greatest(0, coalesce(demand_units, 0) - coalesce(capacity_units, 0)) AS shortfall_units
FROM o FULL OUTER JOIN f USING (run_date, depot_id)
