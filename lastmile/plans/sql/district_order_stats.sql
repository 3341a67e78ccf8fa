SELECT run_date, district, count(*) AS total_orders FROM warehouse GROUP BY run_date, district
