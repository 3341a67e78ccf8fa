WITH planned AS (
    SELECT DISTINCT run_date, order_id FROM (SELECT run_date, unnest(stops).order_id AS order_id FROM current_plans)
    WHERE order_id IS NOT NULL
),
scans AS (
    SELECT run_date, order_id, attempted_at, coalesce(lower(trim(outcome)) = 'delivered', false) AS delivered
    FROM delivery_attempts WHERE order_id IS NOT NULL
),
tried AS (
    SELECT run_date, order_id, min(attempted_at) FILTER (delivered) AS delivered_at FROM scans GROUP BY ALL
),
judged AS (
    SELECT t.*,
        NOT EXISTS (SELECT 1 FROM scans s WHERE s.order_id = t.order_id AND s.attempted_at < t.delivered_at) AS first_try,
        floor(epoch(delivered_at))::BIGINT % 86400 // 60 BETWEEN
            CASE WHEN regexp_full_match(w.delivery_window_start, '\d+:\d+')
                 THEN split_part(w.delivery_window_start, ':', 1)::INT * 60 + split_part(w.delivery_window_start, ':', 2)::INT ELSE 540 END
            AND CASE WHEN regexp_full_match(w.delivery_window_end, '\d+:\d+')
                 THEN split_part(w.delivery_window_end, ':', 1)::INT * 60 + split_part(w.delivery_window_end, ':', 2)::INT ELSE 1260 END AS on_time
    FROM tried t LEFT JOIN warehouse w ON w.order_id = t.order_id
)
SELECT d.run_date,
    (SELECT count(*) FROM planned p WHERE p.run_date = d.run_date) AS planned_orders,
    (SELECT count(*) FROM planned p WHERE p.run_date = d.run_date AND NOT EXISTS (
        SELECT 1 FROM tried t WHERE t.run_date = p.run_date AND t.order_id = p.order_id)) AS missed_orders,
    count(j.order_id) AS attempted_orders,
    count(delivered_at) AS delivered_orders,
    count(*) FILTER (delivered_at IS NOT NULL AND first_try) AS first_try_orders,
    count(*) FILTER (delivered_at IS NOT NULL AND on_time) AS on_time_orders,
    (2 * 10000 * count(delivered_at) + count(j.order_id)) // nullif(2 * count(j.order_id), 0) / 100.0 AS delivered_pct
FROM (SELECT run_date FROM delivery_attempts UNION SELECT run_date FROM current_plans) d
LEFT JOIN judged j ON j.run_date = d.run_date
GROUP BY d.run_date
