-- Daily CLEANING sales per store, city, state and in total.
WITH r AS (
    SELECT DISTINCT s.id, s.date, s.store_nbr, s.unit_sales, trim(st.state, ' ') AS state, trim(st.city, ' ') AS city
    FROM daily_sales s JOIN products p ON p.item_nbr = s.item_nbr AND p.family = 'CLEANING'
    JOIN stores st ON st.store_nbr = s.store_nbr
)
SELECT date, 'store' AS tier, state, city, store_nbr, COALESCE(SUM(unit_sales), 0.0) AS unit_sales
FROM r GROUP BY date, state, city, store_nbr
UNION ALL SELECT date, 'city', state, city, NULL, COALESCE(SUM(unit_sales), 0.0) FROM r GROUP BY date, state, city
UNION ALL SELECT date, 'state', state, NULL, NULL, COALESCE(SUM(unit_sales), 0.0) FROM r GROUP BY date, state
UNION ALL SELECT date, 'total', NULL, NULL, NULL, COALESCE(SUM(unit_sales), 0.0) FROM r GROUP BY date
