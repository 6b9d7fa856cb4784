SELECT
    source_file,
    pos,
    batch_day,
    (row_number() OVER in_order - 1) // 1000 AS page,
    ((row_number() OVER in_order - 1) % 1000)::INT AS new_pos
FROM {{read_json_batches}} JOIN bronze_files USING (source_file)
WHERE kind <> 'unreadable'
WINDOW in_order AS (PARTITION BY batch_day ORDER BY landed_at, source_file, pos)
