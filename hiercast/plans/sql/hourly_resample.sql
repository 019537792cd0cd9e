-- Hourly sums per series with empty hours in the range as zero.
WITH r AS (SELECT DISTINCT *, date_trunc('hour', ts) AS hour FROM till_readings),
s AS (SELECT node, hour, COALESCE(SUM(amount), 0.0) AS amount FROM r GROUP BY node, hour),
h AS (SELECT unnest(generate_series((SELECT MIN(hour) FROM r), (SELECT MAX(hour) FROM r), INTERVAL 1 HOUR)) AS hour),
n AS (SELECT DISTINCT node FROM r)
SELECT n.node, h.hour, COALESCE(s.amount, 0.0) AS amount
FROM n CROSS JOIN h LEFT JOIN s ON s.node = n.node AND s.hour = h.hour
