WITH counted AS (
    SELECT
        id,
        socrata_id,
        count(id) OVER (PARTITION BY id) AS with_id,
        count(socrata_id) OVER (PARTITION BY socrata_id) AS with_key
    FROM inspections
),
audits (key_column, candidate_rows, not_null, "unique") AS (
    SELECT 'id', count(*), count(*) - count(id), count(*) FILTER (with_id > 1) FROM counted
    UNION ALL
    SELECT 'socrata_id', count(*), count(*) - count(socrata_id), count(*) FILTER (with_key > 1)
    FROM counted
)
SELECT *, not_null + "unique" = 0 AS passed FROM audits
