-- Landed orders that pass cleaning's filters, one row per (run_date, order_id):
-- earliest parsed created_at first, unparseable times last, then the other columns.
parsed AS (
    SELECT p.*,
        CASE WHEN regexp_full_match(created_at,
                '\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d{2}:\d{2})?')
             THEN TRY_CAST(CASE WHEN regexp_matches(created_at, '(Z|[+-]\d{2}:\d{2})$') THEN created_at
                                ELSE created_at || 'Z' END AS TIMESTAMPTZ)
        END AS created_ts
    FROM parcels p
    WHERE order_id IS NOT NULL AND order_id <> ''
      AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND lat BETWEEN 29.5 AND 30.5 AND lon BETWEEN 31.0 AND 31.8
),
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY run_date, order_id
            ORDER BY created_ts ASC NULLS LAST, lat NULLS FIRST, lon NULLS FIRST, district NULLS FIRST,
                     priority NULLS FIRST, weight_kg NULLS FIRST, delivery_window_start NULLS FIRST,
                     delivery_window_end NULLS FIRST) AS rn
        FROM parsed)
    WHERE rn = 1
),
rates AS (
    SELECT r.run_date, r.raw_rows, coalesce(k.clean_rows, 0) AS clean_rows,
           (2 * 10000 * (r.raw_rows - coalesce(k.clean_rows, 0)) + r.raw_rows) // (2 * r.raw_rows) / 100.0
               AS drop_rate_pct
    FROM (SELECT run_date, count(*) AS raw_rows FROM parcels GROUP BY run_date) r
    LEFT JOIN (SELECT run_date, count(*) AS clean_rows FROM kept GROUP BY run_date) k USING (run_date)
),
clean AS (
    SELECT kept.* FROM kept JOIN rates USING (run_date) WHERE rates.drop_rate_pct <= 5.0
),
warehouse AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run_date) AS rn FROM clean)
    WHERE rn = 1
),
current_plans AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY run_date, driver_id ORDER BY planned_at DESC) AS rn
        FROM route_plans)
    WHERE rn = 1
)
