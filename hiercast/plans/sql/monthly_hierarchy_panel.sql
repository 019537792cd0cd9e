-- Monthly sums per node with the number of contributing days.
WITH /*master*/,
m AS (SELECT *, CAST(date_trunc('month', date) AS DATE) AS month FROM master)
SELECT month, 'class_' || CAST(class AS VARCHAR) || '-item_' || CAST(item_nbr AS VARCHAR) AS level, 'item' AS tier,
       SUM(unit_sales) AS unit_sales, COUNT(DISTINCT date) AS days FROM m GROUP BY month, class, item_nbr
UNION ALL
SELECT month, 'class_' || CAST(class AS VARCHAR), 'class', SUM(unit_sales), COUNT(DISTINCT date) FROM m GROUP BY month, class
UNION ALL
SELECT month, 'total', 'total', SUM(unit_sales), COUNT(DISTINCT date) FROM m GROUP BY month
