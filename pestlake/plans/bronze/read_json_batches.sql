WITH files AS (
    SELECT *, coalesce(json_type(TRY_CAST(body AS JSON)) = 'ARRAY', false) AS readable
    FROM bronze_files
    WHERE ends_with(source_file, '.json')
),
elements AS (
    SELECT
        source_file,
        generate_subscripts(items, 1) - 1 AS pos,
        coalesce(unnest(items), 'null') AS raw
    FROM (SELECT source_file, json_extract(if(readable, body, '[]'), '$[*]') AS items FROM files)
)
SELECT
    source_file,
    pos::INT AS pos,
    if(json_type(raw) = 'OBJECT', 'object', 'other') AS kind,
    if(kind = 'object', list_unique(json_keys(raw)), NULL)::INT AS n_keys,
    raw::VARCHAR AS raw
FROM elements
UNION ALL
SELECT source_file, -1, 'unreadable', NULL, body FROM files WHERE NOT readable
