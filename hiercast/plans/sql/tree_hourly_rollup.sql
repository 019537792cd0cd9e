-- Hourly amount of every tree node: leaves from readings, parents summed over their leaves.
WITH RECURSIVE e AS (SELECT DISTINCT node, parent FROM series_tree),
d(node, parent, depth) AS (
    SELECT node, parent, 0 FROM e WHERE node = 'total'
    UNION ALL SELECT e.node, e.parent, d.depth + 1 FROM e JOIN d ON e.parent = d.node
),
leafs AS (SELECT node FROM d WHERE node NOT IN (SELECT parent FROM e WHERE parent IS NOT NULL)),
anc(node, leaf) AS (
    SELECT node, node FROM leafs
    UNION ALL SELECT e.parent, anc.leaf FROM anc JOIN e ON e.node = anc.node WHERE e.parent IS NOT NULL
),
r AS (SELECT DISTINCT *, date_trunc('hour', ts) AS hour FROM till_readings),
s AS (SELECT node, hour, COALESCE(SUM(amount), 0.0) AS amount FROM r GROUP BY node, hour),
h AS (SELECT unnest(generate_series((SELECT MIN(hour) FROM r), (SELECT MAX(hour) FROM r), INTERVAL 1 HOUR)) AS hour),
lh AS (SELECT l.node, h.hour, COALESCE(s.amount, 0.0) AS amount FROM leafs l CROSS JOIN h
       LEFT JOIN s ON s.node = l.node AND s.hour = h.hour)
SELECT a.node, lh.hour, CAST(d.depth AS INTEGER) AS depth, SUM(lh.amount) AS amount
FROM anc a JOIN lh ON lh.node = a.leaf JOIN d ON d.node = a.node
GROUP BY a.node, lh.hour, d.depth
