-- Mean squared error per series over its scored rows, and the floored weight.
WITH /*master*/, /*panel*/, /*frame*/
SELECT level, MIN(tier) AS tier, COUNT(*) AS n, AVG((actual - base) * (actual - base)) AS mse,
       greatest(AVG((actual - base) * (actual - base)), 1e-6) AS weight
FROM frame GROUP BY level
