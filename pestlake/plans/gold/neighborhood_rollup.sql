WITH counts AS (
    SELECT
        (3 - grouping(borough) - grouping(community_board) - grouping(nta))::INT AS level,
        borough,
        community_board,
        nta,
        count(*) AS n,
        count(*) FILTER (bucket = 'passed') AS passed,
        count(*) FILTER (bucket = 'failed') AS failed,
        count(*) FILTER (bucket = 'treated') AS treated,
        count(*) FILTER (bucket = 'monitoring') AS monitoring
    FROM {{bucketed_inspections}}
    GROUP BY ROLLUP (borough, community_board, nta)
)
SELECT
    * RENAME (n AS total_inspections),
    ((20000 * (treated + 2 * failed) + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2)
        AS infestation_score
FROM counts
WHERE n > 0
