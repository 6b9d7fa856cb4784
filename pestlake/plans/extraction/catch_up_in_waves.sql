-- Each landed record is treated as a file of its own.
WITH backlog AS (FROM {{records_with_cursor}} WHERE ahead),
landed AS MATERIALIZED (
    SELECT
        *,
        row_number() OVER (ORDER BY wave, feed, page, pos) AS arrival_id,
        arrival_id || '.json' AS source_file
    FROM (
        SELECT
            *,
            date_trunc('quarter', max(created_at) OVER (PARTITION BY feed, page))::DATE AS wave
        FROM {{paged_backlog}}
    )
),
bronze_files AS (SELECT source_file, to_json([landed])::VARCHAR AS body FROM landed),
inspection_updates AS (
    SELECT arrival_id, NULL AS received_at, records.* EXCLUDE (source_file, pos)
    FROM {{clean_records}} AS records JOIN landed USING (source_file)
),
outcomes AS (SELECT arrival_id, outcome FROM {{upsert_outcomes}})
SELECT
    feed,
    wave,
    if(wave < DATE '2025-10-01', 1, 2) AS run_no,
    count(DISTINCT page) AS pages,
    count(*) AS records,
    max(created_at) AS last_created_at,
    max_by(socrata_id, arrival_id) AS last_id,
    count(outcome) AS accepted,
    count(*) - count(outcome) AS errors,
    count(*) FILTER (outcome = 'inserted') AS inserted,
    count(*) FILTER (outcome = 'replaced') AS replaced
FROM landed LEFT JOIN outcomes USING (arrival_id)
GROUP BY feed, wave
