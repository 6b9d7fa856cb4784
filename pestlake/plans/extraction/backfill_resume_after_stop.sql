WITH backlog AS (FROM feed_records WHERE created_at > TIMESTAMP '1970-01-01')
SELECT
    feed,
    page,
    folder,
    count(*) AS records,
    arg_min(socrata_id, pos) AS first_id,
    arg_max(socrata_id, pos) AS last_id,
    max(created_at) AS last_created_at
FROM {{paged_backlog}}
GROUP BY ALL
