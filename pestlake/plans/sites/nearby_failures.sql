WITH failures AS MATERIALIZED (FROM {{numbered_visits}} WHERE bucket = 'failed'),
sites AS (SELECT DISTINCT latitude, longitude FROM failures),
near AS (
    SELECT here.socrata_id, other_latitude, other_longitude, metres
    FROM {{site_distances}} AS pair
    JOIN failures AS here ON here.latitude = pair.latitude AND here.longitude = pair.longitude
    JOIN failures AS there ON there.latitude = other_latitude AND there.longitude = other_longitude
    WHERE metres <= 100
        AND (pair.latitude, pair.longitude) <> (other_latitude, other_longitude)
        AND there.inspection_date < here.inspection_date
        AND there.inspection_date >= here.inspection_date - INTERVAL 30 DAYS
)
SELECT
    socrata_id,
    count(metres) AS nearby_failures,
    count(DISTINCT (other_latitude, other_longitude)) FILTER (metres IS NOT NULL) AS nearby_sites,
    min(metres) AS nearest_m
FROM failures LEFT JOIN near USING (socrata_id)
GROUP BY ALL
