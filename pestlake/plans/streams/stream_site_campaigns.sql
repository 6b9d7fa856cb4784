WITH gaps AS (
    SELECT *, inspection_date > lag(inspection_date) OVER site + INTERVAL 45 DAYS AS after_lull
    FROM {{numbered_visits}}
    WINDOW site AS (PARTITION BY latitude, longitude ORDER BY step)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (after_lull) OVER (PARTITION BY latitude, longitude ORDER BY step)
            AS campaign
    FROM gaps
)
SELECT
    latitude,
    longitude,
    min(inspection_date) AS first_visit,
    max(inspection_date) AS last_visit,
    count(*) AS visits,
    count(*) FILTER (bucket = 'failed') AS failed,
    count(*) FILTER (bucket = 'treated') AS treated
FROM numbered
GROUP BY latitude, longitude, campaign
