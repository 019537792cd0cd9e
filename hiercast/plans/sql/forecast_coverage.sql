-- Test days with actuals, with forecasts, with both and with only one per level.
WITH /*master*/, /*panel*/,
a AS (SELECT DISTINCT level, date FROM panel WHERE date >= DATE '2017-01-01'),
f AS (SELECT DISTINCT level, date FROM team_forecasts WHERE predictions IS NOT NULL),
j AS (SELECT COALESCE(a.level, f.level) AS level, a.date IS NOT NULL AS has_a, f.date IS NOT NULL AS has_f
      FROM a FULL JOIN f ON a.level = f.level AND a.date = f.date)
SELECT level, COUNT(*) FILTER (WHERE has_a) AS actual_days, COUNT(*) FILTER (WHERE has_f) AS forecast_days,
       COUNT(*) FILTER (WHERE has_a AND has_f) AS both_days, COUNT(*) FILTER (WHERE has_a AND NOT has_f) AS actual_only,
       COUNT(*) FILTER (WHERE has_f AND NOT has_a) AS forecast_only
FROM j GROUP BY level
