-- Leaves adding into each node of the product hierarchy.
WITH /*master*/,
k AS (SELECT DISTINCT class, 'class_' || CAST(class AS VARCHAR) || '-item_' || CAST(item_nbr AS VARCHAR) AS leaf FROM master)
SELECT leaf AS level, leaf, 'item' AS tier FROM k
UNION ALL SELECT 'class_' || CAST(class AS VARCHAR), leaf, 'class' FROM k
UNION ALL SELECT 'total', leaf, 'total' FROM k
