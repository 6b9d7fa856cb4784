WITH visits AS (
    SELECT
        *,
        step > coalesce(max(step) FILTER (bucket = 'passed') OVER site, 0) AND bucket = 'failed'
            AS is_open
    FROM {{numbered_visits}}
    WINDOW site AS (PARTITION BY latitude, longitude)
)
SELECT
    latitude,
    longitude,
    last(zip_code ORDER BY step) AS zip_code,
    count(*) AS visits,
    count(*) FILTER (bucket = 'failed') AS failures,
    count(*) FILTER (is_open) AS open_failures,
    min(inspection_date) FILTER (is_open) AS open_since,
    count(*) FILTER (bucket = 'treated' AND step > opened) AS treatments_since,
    max(inspection_date) AS last_inspection_date,
    last(result ORDER BY step) AS last_result
FROM (
    SELECT *, min(step) FILTER (is_open) OVER (PARTITION BY latitude, longitude) AS opened
    FROM visits
)
WHERE opened IS NOT NULL
GROUP BY latitude, longitude
