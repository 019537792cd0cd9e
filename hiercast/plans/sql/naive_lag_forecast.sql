-- Previous observed value of each series as the test-period forecast.
WITH /*master*/, /*panel*/,
l AS (SELECT date, level, tier, unit_sales, lag(unit_sales) OVER (PARTITION BY level ORDER BY date) AS predictions FROM panel)
SELECT * FROM l WHERE date >= DATE '2017-01-01' AND predictions IS NOT NULL
