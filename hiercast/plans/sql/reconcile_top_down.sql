-- Top-down: the total base split to items by historical share, classes summed from items.
WITH /*master*/, /*panel*/, /*frame*/, /*grid*/,
hist AS (SELECT level, SUM(unit_sales) AS h FROM panel WHERE date < DATE '2017-01-01' GROUP BY level),
items AS (SELECT DISTINCT k.level, k.parent, COALESCE(h.h, 0.0) AS h FROM grid k LEFT JOIN hist h USING (level) WHERE k.tier = 'item'),
sh AS (SELECT level, parent, CASE WHEN SUM(h) OVER () <> 0 THEN h / SUM(h) OVER () ELSE 1.0 / COUNT(*) OVER () END AS share FROM items),
top AS (SELECT date, base FROM grid WHERE tier = 'total'),
iv AS (SELECT t.date, s.level, s.parent, t.base * s.share AS v FROM sh s CROSS JOIN top t)
SELECT g.date, g.level, g.tier, g.observed,
       CASE WHEN g.tier = 'item' THEN (SELECT v FROM iv WHERE iv.level = g.level AND iv.date = g.date)
            WHEN g.tier = 'class' THEN COALESCE((SELECT SUM(v) FROM iv WHERE iv.parent = g.level AND iv.date = g.date), 0.0)
            ELSE COALESCE((SELECT SUM(v) FROM iv WHERE iv.date = g.date), 0.0) END AS predicted_reconcil
FROM grid g
