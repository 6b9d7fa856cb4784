WITH visits AS {{numbered_visits}}
SELECT
    f.socrata_id AS failure_id,
    f.inspection_date AS failed_at,
    t.socrata_id AS treatment_id,
    t.inspection_date AS treated_at,
    t.result AS treatment
FROM (FROM visits WHERE bucket = 'failed') AS f
LEFT JOIN (FROM visits WHERE bucket = 'treated') AS t
    ON t.latitude = f.latitude
    AND t.longitude = f.longitude
    AND t.inspection_date BETWEEN f.inspection_date AND f.inspection_date + INTERVAL 30 DAYS
QUALIFY row_number() OVER (PARTITION BY f.socrata_id ORDER BY t.step) = 1
