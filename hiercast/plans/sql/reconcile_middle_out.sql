-- Middle-out: classes keep their base, items split it by share within the class, total sums classes.
WITH /*master*/, /*panel*/, /*frame*/, /*grid*/,
hist AS (SELECT level, SUM(unit_sales) AS h FROM panel WHERE date < DATE '2017-01-01' GROUP BY level),
items AS (SELECT DISTINCT k.level, k.parent, COALESCE(h.h, 0.0) AS h FROM grid k LEFT JOIN hist h USING (level) WHERE k.tier = 'item'),
sh AS (SELECT level, parent,
              CASE WHEN SUM(h) OVER (PARTITION BY parent) <> 0 THEN h / SUM(h) OVER (PARTITION BY parent)
                   ELSE 1.0 / COUNT(*) OVER (PARTITION BY parent) END AS share FROM items)
SELECT g.date, g.level, g.tier, g.observed,
       CASE WHEN g.tier = 'item' THEN (SELECT c.base * s.share FROM sh s JOIN grid c ON c.level = s.parent AND c.date = g.date WHERE s.level = g.level)
            WHEN g.tier = 'class' THEN g.base
            ELSE COALESCE((SELECT SUM(c.base) FROM grid c WHERE c.tier = 'class' AND c.date = g.date), 0.0) END AS predicted_reconcil
FROM grid g
