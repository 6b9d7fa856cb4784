WITH visits AS (
    SELECT
        *,
        min(step) FILTER (bucket = 'passed')
            OVER (PARTITION BY latitude, longitude ORDER BY step DESC) AS closing
    FROM {{numbered_visits}}
),
in_episode AS (
    FROM visits
    QUALIFY step
        >= min(step) FILTER (bucket = 'failed') OVER (PARTITION BY latitude, longitude, closing)
)
SELECT
    first(socrata_id ORDER BY step) AS opened_id,
    latitude,
    longitude,
    min(inspection_date) AS opened_at,
    min(inspection_date) FILTER (step = closing) AS closed_at,
    (closed_at::DATE - opened_at::DATE)::INT AS days_open,
    count(*) AS visits,
    count(*) FILTER (bucket = 'failed') AS failures,
    count(*) FILTER (bucket = 'treated') AS treatments
FROM in_episode
GROUP BY latitude, longitude, closing
