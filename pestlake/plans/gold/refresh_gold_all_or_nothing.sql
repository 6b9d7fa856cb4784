WITH candidates AS (
    SELECT gold_table, gold_table = 'monthly' AND year IS NULL AS offends FROM {{rebuild_gold}}
),
verdict AS (SELECT count(*) FILTER (offends) = 0 AS published FROM candidates),
stored AS (
    SELECT gold_table, total_inspections, refreshed_at
    FROM {{refresh_gold}}
    WHERE (FROM verdict)
    UNION ALL
    SELECT gold_table, total_inspections, TIMESTAMP '2025-01-20'
    FROM {{all_summaries}}
    WHERE NOT (FROM verdict) AND (gold_table <> 'monthly' OR year IS NOT NULL)
)
SELECT
    gold_table,
    coalesce(offered.n, 0) AS candidate_rows,
    coalesce(offered.offending, 0) AS violations,
    (FROM verdict) AS published,
    coalesce(kept.n, 0) AS stored_rows,
    coalesce(kept.total, 0)::BIGINT AS stored_inspections,
    kept.latest AS last_refreshed_at
FROM (VALUES ('borough'), ('monthly'), ('zip')) AS names (gold_table)
LEFT JOIN (
    SELECT gold_table, count(*) AS n, count(*) FILTER (offends) AS offending
    FROM candidates GROUP BY ALL
) AS offered USING (gold_table)
LEFT JOIN (
    SELECT gold_table, count(*) AS n, sum(total_inspections) AS total, max(refreshed_at) AS latest
    FROM stored GROUP BY ALL
) AS kept USING (gold_table)
