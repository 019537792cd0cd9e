-- Hourly takings per series over distinct readings received within 24 hours of the hour's end.
WITH r AS (SELECT DISTINCT *, date_trunc('hour', ts) AS hour FROM till_readings)
SELECT node, hour, COUNT(*) AS readings, COALESCE(SUM(amount), 0.0) AS amount
FROM r WHERE received_at <= hour + INTERVAL 25 HOUR
GROUP BY node, hour
