WITH visits AS {{numbered_visits}},
followed AS (
    SELECT t.socrata_id, t.borough, t.result, first(c.bucket ORDER BY c.step) AS verdict
    FROM (FROM visits WHERE bucket = 'treated') AS t
    LEFT JOIN (FROM visits WHERE bucket IN ('passed', 'failed')) AS c
        ON c.latitude = t.latitude
        AND c.longitude = t.longitude
        AND c.inspection_date > t.inspection_date
        AND c.inspection_date <= t.inspection_date + INTERVAL 90 DAYS
    GROUP BY ALL
)
SELECT
    borough,
    result AS treatment,
    count(*) AS treatments,
    count(verdict) AS checked,
    count(*) FILTER (verdict = 'passed') AS passed,
    ((20000 * passed + checked) // nullif(2 * checked, 0) * 0.01)::DECIMAL(5, 2) AS pass_rate
FROM followed
GROUP BY borough, result
