WITH daily AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run_date, driver_id ORDER BY reported_at DESC) AS rn
        FROM couriers
        WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon))
    WHERE rn = 1
),
firsts AS (SELECT driver_id, district AS home_district, capacity_kg FROM (
               SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY run_date) AS rn FROM daily)
           WHERE rn = 1),
lasts AS (SELECT * EXCLUDE (rn) FROM (
              SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY run_date DESC) AS rn FROM daily)
          WHERE rn = 1)
SELECT l.driver_id, l.lat, l.lon, f.home_district, f.capacity_kg, coalesce(l.status, 'available') AS status,
       l.reported_at AS last_updated_at
FROM lasts l JOIN firsts f USING (driver_id)
