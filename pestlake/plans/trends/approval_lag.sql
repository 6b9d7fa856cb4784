WITH groups AS (
    SELECT
        borough,
        inspection_type,
        count(*) FILTER (hours >= 0) AS measured,
        count(*) FILTER (hours < 0) AS negative,
        count(*) FILTER (hours IS NULL) AS unknown,
        list(hours ORDER BY hours) FILTER (hours >= 0) AS sorted,
        sum(micros) FILTER (hours >= 0) AS all_micros
    FROM (
        SELECT
            *,
            epoch_us(approved_date) - epoch_us(inspection_date) AS micros,
            micros / 1e6 / 3600 AS hours
        FROM inspections
    )
    GROUP BY ALL
)
SELECT
    * EXCLUDE (sorted, all_micros),
    all_micros / 1e6 / 3600 / measured AS mean_hours,
    sorted[(measured + 1) // 2] AS median_hours,
    sorted[(9 * measured + 9) // 10] AS p90_hours
FROM groups
