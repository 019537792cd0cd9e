-- Daily CLEANING sales under total, class, store type and cell groupings.
WITH r AS (
    SELECT DISTINCT s.id, s.date, s.unit_sales, p.class, st.type AS store_type
    FROM daily_sales s JOIN products p ON p.item_nbr = s.item_nbr AND p.family = 'CLEANING'
    JOIN stores st ON st.store_nbr = s.store_nbr
)
SELECT date, 'total' AS grouping, CAST(NULL AS INTEGER) AS class, CAST(NULL AS VARCHAR) AS store_type,
       COALESCE(SUM(unit_sales), 0.0) AS unit_sales FROM r GROUP BY date
UNION ALL SELECT date, 'class', class, NULL, COALESCE(SUM(unit_sales), 0.0) FROM r GROUP BY date, class
UNION ALL SELECT date, 'store_type', NULL, store_type, COALESCE(SUM(unit_sales), 0.0) FROM r GROUP BY date, store_type
UNION ALL SELECT date, 'cell', class, store_type, COALESCE(SUM(unit_sales), 0.0) FROM r GROUP BY date, class, store_type
