SELECT run_date, district, count(*) AS n_orders, count(planned) AS n_planned,
       (2 * 10000 * count(planned) + count(*)) // (2 * count(*)) / 100.0 AS pct_planned
FROM (
    SELECT c.run_date, c.district, s.planned
    FROM clean c
    LEFT JOIN (SELECT DISTINCT run_date, order_id, 1 AS planned
               FROM (SELECT run_date, unnest(stops).order_id AS order_id FROM current_plans)
               WHERE order_id IS NOT NULL) s
      ON s.run_date = c.run_date AND s.order_id = c.order_id)
GROUP BY run_date, district
