-- Submissions made at or after midnight of their target date.
WITH s AS (SELECT DISTINCT * FROM team_forecasts)
SELECT forecast_id, team, level, date, submitted_at,
       CAST(epoch_us(submitted_at) - epoch_us(CAST(date AS TIMESTAMP)) AS DOUBLE) / 3600000000.0 AS hours_late
FROM s WHERE submitted_at >= CAST(date AS TIMESTAMP)
