SELECT
    field,
    count(pos) AS records,
    count(pos) - count(spelled) AS missing,
    count(*) FILTER (family = 'text' AND as_text <> spelled) AS stripped,
    count(spelled) FILTER (
        CASE family WHEN 'text' THEN as_text ISNULL WHEN 'number' THEN as_number ISNULL END
    ) AS nulled
FROM {{schema_fields}} LEFT JOIN (
    FROM {{record_fields}} SEMI JOIN {{clean_records}} USING (source_file, pos)
) USING (field, family)
GROUP BY ALL
