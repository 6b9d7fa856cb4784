WITH cells AS MATERIALIZED (
    SELECT
        floor(latitude * 1000)::INT AS cell_y,
        floor(longitude * 1000)::INT AS cell_x,
        count(*) AS n,
        count(*) FILTER (bucket = 'failed') AS failed,
        count(*) FILTER (bucket = 'treated') AS treated
    FROM {{located_inspections}}
    GROUP BY ALL
    HAVING treated + 2 * failed >= n
),
nodes AS (SELECT [cell_y, cell_x] AS node FROM cells),
edges AS MATERIALIZED (
    SELECT [cell_y, cell_x] AS a, [other_y, other_x] AS b FROM {{adjacent_cells}}
)
SELECT
    cell_y,
    cell_x,
    label[1] AS area_y,
    label[2] AS area_x,
    count(*) OVER area AS area_cells,
    (sum(n) OVER area)::BIGINT AS area_inspections,
    (sum(failed) OVER area)::BIGINT AS area_failed
FROM cells JOIN {{smallest_reachable}} ON node = [cell_y, cell_x]
WINDOW area AS (PARTITION BY label)
