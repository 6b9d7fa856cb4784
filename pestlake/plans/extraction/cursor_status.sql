SELECT
    feed,
    previous_status AS status,
    coalesce(stored.last_created_at, TIMESTAMP '1970-01-01') AS last_created_at,
    stored.last_id,
    fetched AS waiting,
    (epoch_us(drained.last_created_at) - coalesce(epoch_us(stored.last_created_at), 0)) / 1e6 / 3600
        AS hours_behind
FROM {{advance_cursors}} AS drained LEFT JOIN feed_cursors AS stored USING (feed)
