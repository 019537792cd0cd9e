-- Exact distinct items and records per store and day (the approximate count must lie near it).
SELECT date, store_nbr, COUNT(DISTINCT item_nbr) AS items, COUNT(DISTINCT id) AS records
FROM daily_sales GROUP BY date, store_nbr
