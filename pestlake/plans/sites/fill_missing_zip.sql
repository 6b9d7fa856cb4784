WITH located AS MATERIALIZED {{located_inspections}},
sites AS (SELECT DISTINCT latitude, longitude FROM located),
donors AS (
    SELECT DISTINCT latitude AS other_latitude, longitude AS other_longitude, zip_code AS offered
    FROM located
    WHERE regexp_full_match(zip_code, '[0-9]{5}') AND zip_code <> '00000'
),
offers AS (
    FROM {{site_distances}} JOIN donors USING (other_latitude, other_longitude) WHERE metres <= 250
)
SELECT
    socrata_id,
    first(offered ORDER BY metres, offered) AS filled_zip_code,
    min(metres) AS distance_m
FROM located LEFT JOIN offers USING (latitude, longitude)
WHERE zip_code IS NULL
GROUP BY ALL
