SELECT
    socrata_id,
    count(*) AS n_records,
    count(DISTINCT arrival_id) AS deliveries,
    count(DISTINCT updated_at) AS versions
FROM inspection_updates
GROUP BY ALL
HAVING count(*) > 1
