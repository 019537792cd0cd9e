-- Node table of the till-series tree with depth, leaf flag and leaf count.
WITH RECURSIVE e AS (SELECT DISTINCT node, parent FROM series_tree),
d(node, parent, depth) AS (
    SELECT node, parent, 0 FROM e WHERE node = 'total'
    UNION ALL SELECT e.node, e.parent, d.depth + 1 FROM e JOIN d ON e.parent = d.node
),
leafs AS (SELECT node FROM d WHERE node NOT IN (SELECT parent FROM e WHERE parent IS NOT NULL)),
anc(node, leaf) AS (
    SELECT node, node FROM leafs
    UNION ALL SELECT e.parent, anc.leaf FROM anc JOIN e ON e.node = anc.node WHERE e.parent IS NOT NULL
)
SELECT d.node, d.parent, CAST(d.depth AS INTEGER) AS depth, d.node IN (SELECT node FROM leafs) AS is_leaf,
       (SELECT COUNT(*) FROM anc WHERE anc.node = d.node) AS leaves
FROM d
