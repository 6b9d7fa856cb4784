-- The metres between any two of `sites` that are under about 300 m apart in latitude.
SELECT
    a.latitude,
    a.longitude,
    b.latitude AS other_latitude,
    b.longitude AS other_longitude,
    2 * 6371000 * asin(sqrt(least(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
            + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2),
        1
    ))) AS metres
FROM (SELECT *, floor(latitude * 400) + unnest([-1, 0, 1]) AS band FROM sites) AS a
JOIN sites AS b ON floor(b.latitude * 400) = a.band
