WITH counts AS (
    SELECT
        floor(latitude * 200)::INT AS cell_y,
        floor(longitude * 200)::INT AS cell_x,
        count(DISTINCT (latitude, longitude)) AS sites,
        count(*) AS n,
        count(*) FILTER (bucket = 'failed') AS failed,
        count(*) FILTER (bucket = 'treated') AS treated,
        max(inspection_date) AS latest
    FROM {{located_inspections}}
    GROUP BY ALL
)
SELECT
    * EXCLUDE (latest) RENAME (n AS total_inspections),
    ((20000 * (treated + 2 * failed) + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2)
        AS infestation_score,
    latest AS last_inspection_date
FROM counts
