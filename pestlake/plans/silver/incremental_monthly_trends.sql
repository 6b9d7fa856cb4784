WITH merged AS {{upsert_if_newer}},
was AS (SELECT *, (year, month, borough) AS grain FROM {{monthly_trends}}),
now AS (
    WITH inspections AS (FROM merged)
    SELECT *, (year, month, borough) AS grain FROM {{monthly_trends}}
)
SELECT
    coalesce(now.year, was.year) AS year,
    coalesce(now.month, was.month) AS month,
    coalesce(now.borough, was.borough) AS borough,
    CASE
        WHEN was.borough IS NULL THEN 'added' WHEN now.borough IS NULL THEN 'removed' ELSE 'changed'
    END AS change,
    coalesce(was.total_inspections, 0) AS old_total,
    coalesce(now.total_inspections, 0) AS total_inspections,
    coalesce(now.passed, 0) AS passed,
    now.pass_rate,
    coalesce(now.failed, 0) AS failed,
    now.fail_rate,
    coalesce(now.treated, 0) AS treated,
    now.treated_rate,
    coalesce(now.monitoring, 0) AS monitoring,
    now.monitoring_rate
FROM was FULL JOIN now ON was.grain IS NOT DISTINCT FROM now.grain
WHERE (was.total_inspections, was.passed, was.failed, was.treated, was.monitoring)
    IS DISTINCT FROM (now.total_inspections, now.passed, now.failed, now.treated, now.monitoring)
