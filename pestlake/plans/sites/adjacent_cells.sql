-- Each of `cells` with each of the up to eight others that it touches.
WITH rows_around AS (SELECT cell_y, cell_x, cell_y + unnest([-1, 0, 1]) AS other_y FROM cells),
around AS (SELECT *, cell_x + unnest([-1, 0, 1]) AS other_x FROM rows_around)
FROM around SEMI JOIN cells ON cells.cell_y = other_y AND cells.cell_x = other_x
WHERE (cell_y, cell_x) <> (other_y, other_x)
