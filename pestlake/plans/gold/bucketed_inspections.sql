-- The inspections, each with the outcome bucket of its result.
SELECT
    *,
    CASE
        WHEN result = 'Passed' THEN 'passed'
        WHEN result IN ('Failed for Rat Act', 'Failed for Other R') THEN 'failed'
        WHEN result IN ('Bait applied', 'Stoppage done', 'Cleanup done') THEN 'treated'
        WHEN result IN ('Monitoring visit', 'Rat Activity') THEN 'monitoring'
        ELSE 'other'
    END AS bucket
FROM inspections
