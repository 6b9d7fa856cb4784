-- Each source record with its feed's cursor, and whether it is `ahead` of it by creation time.
SELECT
    feed_records.*,
    coalesce(last_created_at, TIMESTAMP '1970-01-01') AS cursor_time,
    nullif(last_id, '') AS cursor_id,
    coalesce(created_at > cursor_time OR created_at = cursor_time AND socrata_id > cursor_id, false)
        AS ahead
FROM feed_records LEFT JOIN feed_cursors USING (feed)
