WITH backlog AS (
    SELECT
        feed,
        count(*) FILTER (ahead) AS n,
        max({'time': created_at, 'id': socrata_id}) FILTER (ahead) AS newest
    FROM {{records_with_cursor}}
    GROUP BY feed
)
SELECT
    feed,
    coalesce(feed_cursors.status, 'HISTORICAL_RUNNING') AS previous_status,
    coalesce(n, 0) AS fetched,
    (fetched + 999) // 1000 AS pages,
    coalesce(newest.time, feed_cursors.last_created_at, TIMESTAMP '1970-01-01') AS last_created_at,
    coalesce(newest.id, feed_cursors.last_id) AS last_id,
    if(previous_status = 'HISTORICAL_RUNNING', 'COMPLETE', previous_status) AS status
FROM backlog FULL JOIN feed_cursors USING (feed)
