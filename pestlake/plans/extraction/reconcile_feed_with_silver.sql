SELECT
    socrata_id,
    CASE
        WHEN silver.id IS NULL THEN 'missing'
        WHEN source.feed IS NULL THEN 'deleted'
        WHEN silver.updated_at IS NULL THEN 'frozen'
        WHEN source.updated_at IS NULL THEN 'unversioned'
        WHEN silver.updated_at < source.updated_at THEN 'stale'
        ELSE 'ahead'
    END AS status,
    source.updated_at AS source_updated_at,
    silver.updated_at AS silver_updated_at
FROM feed_records AS source FULL JOIN inspections AS silver USING (socrata_id)
WHERE CASE
    WHEN silver.id IS NULL THEN true
    WHEN source.feed IS NULL THEN silver.created_at >= (SELECT min(created_at) FROM feed_records)
    ELSE source.updated_at IS DISTINCT FROM silver.updated_at
END
