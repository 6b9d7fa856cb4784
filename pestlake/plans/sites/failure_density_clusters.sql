WITH sites AS MATERIALIZED (
    SELECT DISTINCT latitude, longitude FROM {{located_inspections}} WHERE bucket = 'failed'
),
near AS MATERIALIZED (
    SELECT [latitude, longitude] AS a, [other_latitude, other_longitude] AS b
    FROM {{site_distances}}
    WHERE metres <= 100
),
nodes AS MATERIALIZED (SELECT a AS node FROM near GROUP BY a HAVING count(*) >= 4),
edges AS MATERIALIZED (FROM near WHERE a IN (FROM nodes) AND b IN (FROM nodes))
SELECT
    a[1] AS latitude,
    a[2] AS longitude,
    CASE WHEN count(*) >= 4 THEN 'core' WHEN count(label) > 0 THEN 'border' ELSE 'noise' END
        AS role,
    min(label)[1] AS cluster_latitude,
    min(label)[2] AS cluster_longitude
FROM near LEFT JOIN {{smallest_reachable}} ON node = b
GROUP BY a
