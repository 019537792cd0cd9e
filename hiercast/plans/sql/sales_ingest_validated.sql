-- Distinct records with the first quarantine reason that applies, null when valid.
WITH records AS (SELECT DISTINCT * FROM daily_sales)
SELECT r.id, r.date, r.store_nbr, r.item_nbr, r.unit_sales, r.onpromotion,
       CASE WHEN r.unit_sales IS NULL THEN 'null_unit_sales'
            WHEN r.item_nbr NOT IN (SELECT item_nbr FROM products) THEN 'unknown_item'
            WHEN r.store_nbr NOT IN (SELECT store_nbr FROM stores) THEN 'unknown_store' END AS reason
FROM records r
