SELECT c.run_date, c.order_id, c.district
FROM clean c
WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT run_date, unnest(stops).order_id AS order_id FROM current_plans) s
    WHERE s.run_date = c.run_date AND s.order_id = c.order_id)
