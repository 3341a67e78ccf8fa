SELECT run_date,
       CAST(coalesce(e.road_elements, 0) AS BIGINT) AS road_elements,
       CAST(coalesce(o.order_records, 0) AS BIGINT) AS order_records,
       coalesce(e.road_elements, 0) > 500 AS roads_ok,
       coalesce(o.order_records, 0) = 500 AS orders_ok,
       coalesce(e.road_elements, 0) > 500 AND coalesce(o.order_records, 0) = 500 AS passed
FROM (SELECT run_date, sum(coalesce(len(elements), 0)) AS road_elements FROM road_extracts GROUP BY run_date) e
FULL OUTER JOIN (SELECT run_date, count(*) AS order_records FROM parcels GROUP BY run_date) o USING (run_date)
