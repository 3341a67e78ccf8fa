SELECT district, count(*) AS orders,
       CAST(sum(depot_m) AS BIGINT) AS sum_depot_m, CAST(max(depot_m) AS BIGINT) AS max_depot_m,
       CAST(sum(units) AS BIGINT) AS load_units
FROM (
    SELECT district,
           CAST(floor(2 * 6371000.0 * asin(sqrt(
               sin(radians(lat - 30.0444) / 2) * sin(radians(lat - 30.0444) / 2)
               + (cos(radians(30.0444)) * cos(radians(lat)))
                 * (sin(radians(lon - 31.2357) / 2) * sin(radians(lon - 31.2357) / 2))))) AS BIGINT) AS depot_m,
           CAST(floor(coalesce(weight_kg, 5.0) * 10) AS BIGINT) AS units
    FROM kept)
GROUP BY district
