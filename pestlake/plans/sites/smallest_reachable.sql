-- For each `node` of `nodes`, the smallest node that the two-way `edges` (a, b) connect it to.
WITH RECURSIVE labels (node, label) USING KEY (node) AS (
    SELECT node, node FROM nodes
    UNION ALL
    SELECT known.node, min(changed.label)
    FROM labels AS changed
    JOIN edges ON edges.a = changed.node
    JOIN recurring.labels AS known ON known.node = edges.b
    WHERE changed.label < known.label
    GROUP BY known.node
)
FROM labels
