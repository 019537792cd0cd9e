-- One row per node of the product hierarchy, by key values.
WITH /*master*/,
k AS (SELECT DISTINCT class, item_nbr FROM master)
SELECT 'class_' || CAST(class AS VARCHAR) || '-item_' || CAST(item_nbr AS VARCHAR) AS level, 'item' AS tier,
       'class_' || CAST(class AS VARCHAR) AS parent, class, item_nbr, TRUE AS is_leaf, 2 AS depth FROM k
UNION ALL
SELECT DISTINCT 'class_' || CAST(class AS VARCHAR), 'class', 'total', class, CAST(NULL AS BIGINT), FALSE, 1 FROM k
UNION ALL
SELECT 'total', 'total', NULL, NULL, NULL, FALSE, 0 FROM (SELECT 1 FROM k LIMIT 1)
