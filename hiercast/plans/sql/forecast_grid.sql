-- Every level of the scored frame on every one of its dates; missing cells zero-filled.
WITH /*master*/, /*panel*/, /*frame*/,
levels AS (SELECT DISTINCT level, tier FROM frame),
dates AS (SELECT DISTINCT date FROM frame)
SELECT d.date, l.level, l.tier, f.actual IS NOT NULL AS observed, COALESCE(f.actual, 0.0) AS actual,
       COALESCE(f.base, 0.0) AS predictions
FROM levels l CROSS JOIN dates d LEFT JOIN frame f ON f.level = l.level AND f.date = d.date
