-- The landed sales table: one row per distinct record.
SELECT DISTINCT id, date, store_nbr, item_nbr, unit_sales, onpromotion FROM daily_sales
