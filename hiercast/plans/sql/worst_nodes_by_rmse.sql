-- Ten series with the largest RMSE per tier.
WITH /*master*/, /*panel*/, /*frame*/,
n AS (SELECT tier, level, sqrt(AVG((actual - base) * (actual - base))) AS rmse, COUNT(*) AS n FROM frame GROUP BY tier, level),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY tier ORDER BY rmse DESC, level) AS INTEGER) AS rank FROM n)
SELECT tier, rank, level, rmse, n FROM r WHERE rank <= 10
