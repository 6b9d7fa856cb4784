-- Without the ids. Each source record is treated as a file of its own, named in order of arrival.
WITH bronze_files AS (
    SELECT
        printf('%015d.json', row_number() OVER (ORDER BY socrata_id)) AS source_file,
        to_json([feed_records])::VARCHAR AS body
    FROM feed_records
),
arrivals AS (
    SELECT * EXCLUDE (id) FROM inspections
    UNION ALL BY NAME
    SELECT * EXCLUDE (pos) FROM {{clean_records}}
),
served AS (
    SELECT regexp_replace(socrata_id, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
    FROM feed_records
)
SELECT
    * EXCLUDE (source_file),
    CASE
        WHEN socrata_id NOT IN (SELECT socrata_id FROM inspections) THEN 'inserted'
        WHEN source_file IS NOT NULL THEN 'replaced'
        WHEN socrata_id NOT IN (FROM served)
            AND created_at >= (SELECT min(created_at) FROM feed_records) THEN 'removed'
        ELSE 'kept'
    END AS action
FROM arrivals
QUALIFY 1 = row_number() OVER (
    PARTITION BY socrata_id ORDER BY updated_at DESC NULLS LAST, source_file NULLS FIRST
)
