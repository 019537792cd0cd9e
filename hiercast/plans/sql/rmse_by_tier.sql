-- Pooled RMSE of the current team forecasts per tier.
WITH /*master*/, /*panel*/, /*frame*/
SELECT tier, COUNT(*) AS rows, sqrt(AVG((actual - base) * (actual - base))) AS rmse FROM frame GROUP BY tier
