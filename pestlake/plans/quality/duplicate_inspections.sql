SELECT
    socrata_id,
    first_value(socrata_id) OVER (visit ORDER BY created_at NULLS LAST, socrata_id) AS original_id,
    count(*) OVER visit AS copies
FROM inspections
WHERE inspection_date IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
WINDOW visit AS (PARTITION BY latitude, longitude, inspection_date, inspection_type, result)
QUALIFY socrata_id <> original_id
