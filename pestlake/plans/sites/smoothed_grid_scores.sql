WITH RECURSIVE cells AS MATERIALIZED (
    SELECT
        cell_y,
        cell_x,
        total_inspections,
        100 * (treated + 2 * failed) / total_inspections AS raw_score
    FROM {{grid_hotspots}}
),
adjacent AS MATERIALIZED {{adjacent_cells}},
sweeps (sweep, y, x, score) AS (
    SELECT 0, cell_y, cell_x, raw_score FROM cells
    UNION ALL
    SELECT
        sweep + 1,
        cell_y,
        cell_x,
        (total_inspections * raw_score + 10 * avg(score)) / (total_inspections + 10)
    FROM sweeps JOIN adjacent ON other_y = y AND other_x = x JOIN cells USING (cell_y, cell_x)
    WHERE sweep < 20
    GROUP BY sweep, cell_y, cell_x, total_inspections, raw_score
)
SELECT cells.*, coalesce(score, raw_score) AS smoothed_score
FROM cells LEFT JOIN (FROM sweeps WHERE sweep = 20) ON y = cell_y AND x = cell_x
