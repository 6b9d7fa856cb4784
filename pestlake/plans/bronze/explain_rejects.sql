WITH faults AS (
    SELECT source_file, pos, unnest(string_split(failed_fields, ',')) AS field, error_type
    FROM {{validate_records}}
),
located AS (
    SELECT
        faults.*,
        family,
        if(kind = 'object', raw, '{}') AS members,
        CASE
            WHEN json_exists(members, '/' || alias) THEN alias
            WHEN json_exists(members, '/' || field) THEN field
        END AS json_key,
        json_type(members, '/' || json_key) AS given_as
    FROM faults
    JOIN {{read_json_batches}} USING (source_file, pos)
    LEFT JOIN {{schema_fields}} USING (field)
)
SELECT
    source_file,
    pos,
    field,
    error_type,
    CASE
        WHEN pos = -1 THEN 'unreadable_file'
        WHEN field = 'record' THEN 'not_an_object'
        WHEN json_key IS NULL THEN 'missing'
        WHEN error_type = 'DBError' THEN 'nul_character'
        WHEN family = 'text' THEN 'not_a_string'
        WHEN given_as IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN 'not_a_timestamp'
        ELSE 'bad_timestamp'
    END AS reason,
    json_key,
    if(given_as = 'NULL', 'null', json_extract(members, '/' || json_key)::VARCHAR) AS value
FROM located
