SELECT run_date, cell_x, cell_y, cell_x * 0.005 AS cell_lon, cell_y * 0.005 AS cell_lat, count(*) AS delivery_count
FROM (SELECT run_date, CAST(round_even(lon / 0.005, 0) AS BIGINT) AS cell_x,
             CAST(round_even(lat / 0.005, 0) AS BIGINT) AS cell_y FROM warehouse)
GROUP BY run_date, cell_x, cell_y
