WITH calendar AS (
    SELECT unnest(
        generate_series(min(received_at)::DATE, max(received_at)::DATE, INTERVAL 1 DAY)
    )::DATE AS load_day
    FROM inspection_updates
),
daily AS (
    SELECT load_day, count(DISTINCT arrival_id) AS deliveries
    FROM calendar LEFT JOIN inspection_updates ON received_at::DATE = load_day
    GROUP BY ALL
),
compared AS (
    SELECT *, if(count(*) OVER earlier >= 7, median(deliveries) OVER earlier, NULL) AS baseline
    FROM daily
    WINDOW earlier AS (ORDER BY load_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT
    *,
    CASE
        WHEN deliveries = 0 THEN 'silent'
        WHEN baseline IS NULL THEN 'unknown'
        WHEN deliveries > 3 * baseline THEN 'spike'
        WHEN 3 * deliveries < baseline THEN 'drop'
        ELSE 'normal'
    END AS flag
FROM compared
