-- Pooled RMSE per calendar month and tier.
WITH /*master*/, /*panel*/, /*frame*/
SELECT CAST(date_trunc('month', date) AS DATE) AS month, tier, COUNT(*) AS rows,
       sqrt(AVG((actual - base) * (actual - base))) AS rmse
FROM frame GROUP BY 1, 2
