SELECT extract_id, run_date, tile,
       CAST(coalesce(len(elements), 0) AS INTEGER) AS element_count,
       CAST(coalesce(len(list_filter(elements, lambda e: e IS NULL OR e.id IS NULL)), 0) AS INTEGER) AS missing_id_count,
       CASE WHEN elements IS NULL THEN 'elements_missing'
            WHEN len(elements) = 0 THEN 'elements_empty'
            WHEN len(list_filter(elements, lambda e: e IS NULL OR e.id IS NULL)) > 0 THEN 'element_id_missing'
       END AS error,
       NOT (elements IS NULL OR len(elements) = 0 OR len(list_filter(elements, lambda e: e IS NULL OR e.id IS NULL)) > 0)
           AS valid
FROM road_extracts
