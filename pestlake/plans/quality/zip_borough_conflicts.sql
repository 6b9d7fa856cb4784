WITH pairs AS (
    SELECT
        zip_code,
        borough,
        total_inspections,
        sum(total_inspections) OVER zip AS n,
        first_value(borough) OVER (zip ORDER BY total_inspections DESC, borough) AS main_borough
    FROM {{zip_hotspots}}
    WINDOW zip AS (PARTITION BY zip_code)
    QUALIFY count(*) OVER zip > 1
)
SELECT
    zip_code,
    borough,
    total_inspections,
    ((20000 * total_inspections + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS share,
    main_borough
FROM pairs
