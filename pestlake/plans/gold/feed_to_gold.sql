-- Each source record is treated as a file of its own, named so that the files sort as they arrive.
WITH bronze_files AS (
    SELECT
        printf('%015d.json', row_number() OVER (ORDER BY feed, created_at, socrata_id))
            AS source_file,
        DATE '1970-01-01' AS batch_day,
        TIMESTAMP '1970-01-01' AS landed_at,
        to_json([feed_records])::VARCHAR AS body
    FROM feed_records
    WHERE created_at > TIMESTAMP '1970-01-01'
),
arrivals AS (SELECT *, source_file AS turn FROM {{clean_records}}),
inspections AS {{winning_arrivals}}
FROM {{all_summaries}}
