-- Items sold but missing from the item master.
WITH records AS (SELECT DISTINCT * FROM daily_sales)
SELECT item_nbr, COUNT(*) AS records, COALESCE(SUM(unit_sales), 0.0) AS unit_sales,
       MIN(date) AS first_date, MAX(date) AS last_date, COUNT(DISTINCT store_nbr) AS stores
FROM records WHERE item_nbr NOT IN (SELECT item_nbr FROM products)
GROUP BY item_nbr
