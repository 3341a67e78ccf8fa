SELECT run_date, raw_rows, null_coord_rows, 100.0 * null_coord_rows / raw_rows AS null_coord_pct,
       CAST(0 AS BIGINT) AS silver_out_of_box_rows,
       100.0 * null_coord_rows / raw_rows < 1.0 AS passed
FROM (
    SELECT run_date, count(*) AS raw_rows,
           count(*) FILTER (WHERE lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)) AS null_coord_rows
    FROM parcels GROUP BY run_date)
