WITH behind AS (FROM {{records_with_cursor}} WHERE NOT ahead AND created_at IS NOT NULL),
options AS (SELECT feed, unnest([1, 7, 30, 90, 365]) AS lookback_days FROM feed_cursors),
counts AS (
    SELECT
        feed,
        lookback_days,
        count(*) FILTER (created_at >= cursor_time - to_days(lookback_days)) AS reread,
        count(*) FILTER (updated_at > cursor_time) AS edits,
        count(*) FILTER (
            updated_at > cursor_time AND created_at >= cursor_time - to_days(lookback_days)
        ) AS edits_caught
    FROM options LEFT JOIN behind USING (feed)
    GROUP BY ALL
)
SELECT
    *,
    ((20000 * edits_caught + edits) // nullif(2 * edits, 0) * 0.01)::DECIMAL(5, 2) AS caught_rate
FROM counts
