WITH faults AS (
    SELECT
        source_file,
        pos,
        string_agg(field, ',' ORDER BY field) FILTER (invalid) AS invalid,
        string_agg(field, ',' ORDER BY field) FILTER (unstorable) AS unstorable
    FROM {{record_fields}}
    GROUP BY ALL
    UNION ALL
    SELECT source_file, pos, 'record', NULL FROM {{read_json_batches}} WHERE kind <> 'object'
)
SELECT
    source_file,
    pos,
    CASE WHEN invalid NOTNULL THEN 'ValidationError' WHEN unstorable NOTNULL THEN 'DBError' END
        AS error_type,
    coalesce(invalid, unstorable) AS failed_fields
FROM faults
