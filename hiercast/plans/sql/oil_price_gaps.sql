-- Sales dates without a usable oil price.
WITH d AS (SELECT date, COUNT(DISTINCT id) AS records FROM daily_sales GROUP BY date)
SELECT d.date, CASE WHEN o.date IS NULL THEN 'no_row' ELSE 'null_price' END AS reason, d.records
FROM d LEFT JOIN oil_prices o ON o.date = d.date
WHERE o.date IS NULL OR o.dcoilwtico IS NULL
